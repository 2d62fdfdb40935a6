"""Choosing, naming and ordering columns by rule.

Survey waves and metadata tables have many columns whose names follow
patterns (``kp16_650a``, ``lfdn16``, ``field_start``). These helpers resolve
selection rules against ``df.columns`` on the driver (names only, never rows)
and turn them into one ``select``, ``toDF`` or ``withColumns`` call, so the
plan Spark optimizes is the same as if the columns had been listed by hand.

Selectors:

* a column name (``"lfdn"``) or a 0-based position (``4``);
* :func:`name_range` — every column from one name to another, both included;
* :func:`starts_with`, :func:`ends_with`, :func:`contains`, :func:`matches` —
  name patterns; they ignore case unless ``ignore_case=False``.

Selected names keep table order for patterns and ranges and the order of the
selectors otherwise; a column selected twice appears once.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Selector:
    """A rule that picks column names out of a table's column list."""

    def __init__(self, pick: Callable[[list[str]], list[str]], label: str):
        self._pick = pick
        self.label = label

    def __call__(self, columns: list[str]) -> list[str]:
        return self._pick(columns)

    def __repr__(self) -> str:
        return self.label


def name_range(first: str, last: str) -> Selector:
    """Columns from ``first`` to ``last`` in table order, both included."""

    def pick(columns: list[str]) -> list[str]:
        i, j = columns.index(first), columns.index(last)
        lo, hi = min(i, j), max(i, j)
        return columns[lo:hi + 1]

    return Selector(pick, f"{first}:{last}")


def _pattern(regex: str, ignore_case: bool) -> Selector:
    rx = re.compile(regex, re.IGNORECASE if ignore_case else 0)
    return Selector(lambda columns: [c for c in columns if rx.search(c)], regex)


def starts_with(prefix: str, ignore_case: bool = True) -> Selector:
    return _pattern("^" + re.escape(prefix), ignore_case)


def ends_with(suffix: str, ignore_case: bool = True) -> Selector:
    return _pattern(re.escape(suffix) + "$", ignore_case)


def contains(text: str, ignore_case: bool = True) -> Selector:
    return _pattern(re.escape(text), ignore_case)


def matches(regex: str, ignore_case: bool = True) -> Selector:
    """Names in which the regular expression finds a match."""
    return _pattern(regex, ignore_case)


def resolve(columns: list[str], *selectors: str | int | Selector) -> list[str]:
    """Names chosen by ``selectors``, without repeats; unknown names are an error."""
    out: list[str] = []
    for sel in selectors:
        if isinstance(sel, Selector):
            picked = sel(columns)
        elif isinstance(sel, int):
            picked = [columns[sel]]
        elif sel in columns:
            picked = [sel]
        else:
            raise KeyError(f"no column {sel!r}")
        out += [c for c in picked if c not in out]
    return out


def select_columns(df: DataFrame, *selectors: str | int | Selector, drop: bool = False) -> DataFrame:
    """Keep the selected columns (in selection order), or with ``drop`` all others."""
    chosen = resolve(df.columns, *selectors)
    if drop:
        return df.select(*[F.col(_q(c)) for c in df.columns if c not in chosen])
    return df.select(*[F.col(_q(c)) for c in chosen])


def relocate_column(df: DataFrame, column: str, before: str) -> DataFrame:
    """Move ``column`` directly in front of ``before``."""
    rest = [c for c in df.columns if c != column]
    at = rest.index(before)
    return df.select(*[F.col(_q(c)) for c in rest[:at] + [column] + rest[at:]])


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Put ``prefix`` in front of every column name, identifiers included."""
    return df.toDF(*[prefix + c for c in df.columns])


def clean_name(name: str) -> str:
    """Snake-case ASCII form of one name: ``Load-Date`` and ``loadDate`` give ``load_date``.

    Accents are dropped (``Länge`` gives ``lange``) and ``ß`` becomes ``ss``.
    """
    plain = unicodedata.normalize("NFKD", name.replace("ß", "ss")).encode("ascii", "ignore").decode()
    split_camel = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", plain)
    snake = re.sub(r"[^0-9a-z]+", "_", split_camel.lower()).strip("_")
    return snake or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """Snake-case, unique column names; a repeated name gets ``_2``, ``_3``, ..."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = clean_name(c)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def map_columns(df: DataFrame, selectors: Iterable[str | int | Selector],
                fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one column expression to every selected column, in a single projection."""
    chosen = resolve(df.columns, *selectors)
    return df.withColumns({c: fn(F.col(_q(c))) for c in chosen})


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
