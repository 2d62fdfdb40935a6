"""Round trips through the file sources: DOCX exports and Stata wave files."""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd

from presspanel.sources import docx, stata
from presspanel.sources.files import file_order, scan_files

W_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def _docx(paragraphs, cell_texts=()) -> bytes:
    def para(text, style=None):
        ppr = f'<w:pPr><w:pStyle w:val="{style}"/></w:pPr>' if style else ""
        return f'<w:p>{ppr}<w:r><w:t xml:space="preserve">{text}</w:t></w:r></w:p>'
    cells = "".join(f"<w:tc>{para(t)}</w:tc>" for t in cell_texts)
    table = f"<w:tbl><w:tr>{cells}</w:tr></w:tbl>" if cell_texts else ""
    body = "".join(para(t, s) for t, s in paragraphs) + table
    xml = f'<?xml version="1.0"?><w:document xmlns:w="{W_NS}"><w:body>{body}</w:body></w:document>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("word/document.xml", xml)
    return buf.getvalue()


def test_docx_round_trip(spark, scratch):
    # Made-up export content for the test.
    with open(os.path.join(scratch, "b.DOCX"), "wb") as fh:
        fh.write(_docx([("Titel", "Title"), ("Die Welt", None), ("End of Document", None)], ["Zelle"]))
    with open(os.path.join(scratch, "a.DOCX"), "wb") as fh:
        fh.write(_docx([("Erster", None), (" ", None)]))
    with open(os.path.join(scratch, "c.docx"), "wb") as fh:
        fh.write(_docx([("nicht gelesen", None)]))
    rows = sorted(tuple(r) for r in docx.read_docx_paragraphs(spark, scratch).collect())
    assert rows == [("a.DOCX", 1, "paragraph", None, "Erster"), ("a.DOCX", 2, "paragraph", None, " "),
                    ("b.DOCX", 1, "paragraph", "Title", "Titel"), ("b.DOCX", 2, "paragraph", None, "Die Welt"),
                    ("b.DOCX", 3, "paragraph", None, "End of Document"),
                    ("b.DOCX", 4, "table cell", None, "Zelle")]
    order = {r.file_name: r.file_ord for r in file_order(scan_files(spark, scratch, "*DOCX", False)).collect()}
    assert order == {"a.DOCX": 0, "b.DOCX": 1}


def test_stata_round_trip(spark, scratch):
    # Made-up survey answers and labels for the test.
    df = pd.DataFrame({"lfdn": pd.Series([1, 2, 3], dtype="int32"),
                       "kp16_650a": [8.0, -99.0, None],
                       "kp16_datetime": ["2021-05-06 10:00:00", "", "2021-05-07 09:00:00"]})
    df.to_stata(os.path.join(scratch, "16-welle.dta"), write_index=False, version=118,
                variable_labels={"kp16_650a": "Skalometer A"},
                value_labels={"kp16_650a": {-99: "keine Angabe", 8: "+2"}})
    variables, values = stata.extract_codebook(spark, scratch)
    v = {r.name: r for r in variables.collect()}
    assert (v["kp16_650a"].storage_type, v["kp16_650a"].var_label, v["kp16_650a"].label_set) == (
        "double", "Skalometer A", "kp16_650a")
    assert v["lfdn"].col_ord == 1 and v["kp16_datetime"].storage_type.startswith("str")
    assert sorted((r.code, r.label) for r in values.collect()) == [(-99, "keine Angabe"), (8, "+2")]
    schema = stata.wave_schema(variables, "16-welle.dta")
    rows = stata.read_wave(spark, scratch, "16-welle.dta", schema).orderBy("lfdn").collect()
    assert [(r.lfdn, r.kp16_650a) for r in rows] == [(1, 8.0), (2, -99.0), (3, None)]
