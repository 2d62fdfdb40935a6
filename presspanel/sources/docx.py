"""Archive export files (DOCX) to paragraph rows, parsed in parallel by file.

A DOCX file is a zip archive whose ``word/document.xml`` lists the body in
order: paragraphs (``w:p``) and tables (``w:tbl``) whose cells hold
paragraphs. Each file becomes rows ``(file_name, para_no, content_type,
style_name, text)`` in document order, with ``para_no`` counted from 1 and
table cells as ``table cell`` rows. The files are read by Spark's binary-file
source and parsed inside ``mapInPandas``; only one file's XML is in memory in
a task at a time.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from presspanel.sources.files import scan_files

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"

PARAGRAPH_SCHEMA = ("file_name string, para_no long, content_type string, style_name string, "
                    "text string")


def _paragraph_text(p: ElementTree.Element) -> str:
    parts = []
    for node in p.iter():
        if node.tag == W + "t" and node.text:
            parts.append(node.text)
        elif node.tag == W + "tab":
            parts.append("\t")
        elif node.tag in (W + "br", W + "cr"):
            parts.append("\n")
    return "".join(parts)


def _style(p: ElementTree.Element) -> str | None:
    style = p.find(f"{W}pPr/{W}pStyle")
    return style.get(W + "val") if style is not None else None


def docx_paragraphs(content: bytes) -> list[tuple[str, str | None, str]]:
    """``(content_type, style_name, text)`` of each body paragraph and table cell, in order."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        root = ElementTree.fromstring(zf.read("word/document.xml"))
    body = root.find(W + "body")
    out: list[tuple[str, str | None, str]] = []
    if body is None:
        return out
    for child in body:
        if child.tag == W + "p":
            out.append(("paragraph", _style(child), _paragraph_text(child)))
        elif child.tag == W + "tbl":
            for cell in child.iter(W + "tc"):
                text = "\n".join(_paragraph_text(p) for p in cell.findall(W + "p"))
                out.append(("table cell", None, text))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            rows = docx_paragraphs(bytes(content))
            yield pd.DataFrame({
                "file_name": [name] * len(rows),
                "para_no": pd.Series(range(1, len(rows) + 1), dtype="int64"),
                "content_type": [r[0] for r in rows],
                "style_name": [r[1] for r in rows],
                "text": [r[2] for r in rows],
            })


def read_docx_paragraphs(spark: SparkSession, folder: str, glob: str = "*DOCX") -> DataFrame:
    """Paragraph rows of all export files in ``folder`` whose names match ``glob``."""
    files = scan_files(spark, folder, glob).select("file_name", "content")
    return files.mapInPandas(_parse_batches, PARAGRAPH_SCHEMA)
