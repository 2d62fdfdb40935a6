"""DuckDB SQL stating what many jobs return, over the same tables as views.

Each ``<name>.sql`` file states the result of the job of that name; files
starting with ``_`` are shared parts. Both are spliced in where a query names them in
braces (``{lines}``, ``{political_corpus}``, ...). The SQL is written independently of
the Spark plans (per-article windows, chained joins) so that it checks them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(text: str, parts: dict[str, str]) -> str:
    for _ in range(6):
        for name, body in parts.items():
            text = text.replace("{" + name + "}", body)
    return text


def oracle_queries() -> dict[str, str]:
    """Map of job name to complete DuckDB SQL."""
    parts = {path.stem.removeprefix("_"): path.read_text().strip() for path in _HERE.glob("*.sql")}
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = _expand(path.read_text().strip(), parts)
    return out
