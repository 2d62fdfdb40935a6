"""Hand-worked article examples run through the article jobs end to end."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import spark_rows
from presspanel.jobs import articles as ja

NBSP = "\u00a0"

# Made-up export files for the test: articles, outlets and people are invented.
FILE_A = [
    "Koalition streitet über Etat", "Der Tagesspiegel", "Mittwoch 21. Juli 2021", NBSP,
    "Copyright 2021 Beispielverlag",
    "Section: BERLIN-BRANDENBURG FQT:FRÜH; S. B12; Ausg. 24", "Length: 412 words",
    "Byline: A. Muster", "B. Beispiel", "Highlight: Streit:  neue Runde", "Body",
    "Der Etat wackelt. Mehr dazu (https://example.org/a) online.", "Original Gesamtseiten-PDF",
    "Quelle https://example.org/b", "Graphic", "Foto: Archiv", "Classification",
    "Load-Date: July 22, 2021", "End of Document",
    "Nur ein Bild", "BILD Bund", "Donnerstag 22. Juli 2021", "Copyright 2021 Beispielverlag",
    "Section: SPORT; S. 9", "End of Document",
]
FILE_B = [
    "Kurzmeldung", "Link zum PDF-Dokument", "Die Welt", "Mittwoch 3. März 2021",
    "Copyright 2021 Beispielverlag", "Section: POLITIK; Ausland; S. 7; Ausg. 52",
    "Length: 3 words", "Body", "Nur ein Absatz.", "Classification", "Load-Date: March 3, 2021",
    "End of Document",
    "Ohne Datum", "Unbekanntes Blatt", "undatiert", "Copyright 2021 Beispielverlag",
    "Section: KULTUR; S. III", "Length: 2 words", "Body", "Erster Absatz.",
    "Load-Date: May 1, 2021", "End of Document",
]
# Odd cases: an unclosed tail, Body inside the header, a repeated key, section
# layouts without a match, an impossible date, a null paragraph and a file that
# is not read because of its lower-case suffix.
FILE_C = [
    "Erster Fall", "Die Welt", "31. Februar 2021", "Copyright", "Section: A;S. 1",
    "Byline: X", "Byline: Y", "Body", "Text eins.", "End of Document",
    "Zweiter Fall", "Die Welt", "Body", "Body-Zeile", "End of Document",
    "Dritter Fall", "Die Welt", "03.03.2021", "Copyright", "Section: NUR", "Body", "Text.",
    "End of Document",
    "Vierter Fall", "Die Welt", "Mittwoch, 3. Mär. 2021 Nachtrag", "Copyright",
    "Section: A; B; C; D; E", "Body", "Schluss ohne Ende.",
]
OUTLETS = [("BILD Bund", "bild"), ("Der Tagesspiegel", "ts"), ("Die Welt", "welt"),
           ("Frankfurter Rundschau", "fr"), ("taz, die tageszeitung", "taz")]


def _rows(name, lines):
    return [(name, i + 1, "paragraph", "Normal", t) for i, t in enumerate(lines)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    rows = _rows("a.DOCX", FILE_A) + _rows("b.DOCX", FILE_B) + _rows("c.DOCX", FILE_C)
    rows += _rows("skipped.docx", FILE_B)
    rows += [("c.DOCX", 999, "paragraph", None, None), ("a.DOCX", 3, "paragraph", "Normal", FILE_A[2])]
    schema = "file_name string, para_no long, content_type string, style_name string, text string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "export_paragraphs.parquet"))
    spark.createDataFrame(OUTLETS, "publication string, pub string").write.parquet(
        os.path.join(folder, "outlet_codes.parquet"))
    return folder


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_lower_case_suffix_is_not_read(spark, root):
    files = {r.file_name for r in ja.export_file_index(spark, root).collect()}
    assert files == {"a.DOCX", "b.DOCX", "c.DOCX"}


def test_articles_of_hand_worked_files(spark, root):
    arts = by_key(ja.parse_articles(spark, root), "file_name", "art_no")
    a0 = arts[("a.DOCX", 0)]
    assert a0["date"] == dt.date(2021, 7, 21)
    assert (a0["section"], a0["subsection"], a0["page_section_prefix"], a0["page"], a0["issue"]) == (
        "Berlin-Brandenburg", None, "B", 12, "Ausg. 24")
    assert a0["length"] == 412 and a0["load_date"] == dt.date(2021, 7, 22)
    assert a0["byline"] == "A. Muster; B. Beispiel" and a0["highlight"] == "Streit: neue Runde"
    assert "foto" not in a0["meta"]
    assert a0["text"] == "Der Etat wackelt. Mehr dazu (https://example.org/a) online.\nQuelle https://example.org/b"
    assert ("a.DOCX", 1) not in arts  # no body
    b0 = arts[("b.DOCX", 0)]
    assert (b0["date"], b0["section"], b0["subsection"], b0["page"], b0["issue"], b0["length"]) == (
        dt.date(2021, 3, 3), "Politik", "Ausland", 7, "Ausg. 52", 3)
    b1 = arts[("b.DOCX", 1)]
    assert (b1["date"], b1["section"], b1["page"], b1["issue"], b1["load_date"]) == (
        None, "Kultur", None, None, None)
    assert b1["text"] == "Erster Absatz.\nLoad-Date: May 1, 2021"


def test_article_ids_count_segments_across_files(spark, root):
    ids = by_key(ja.article_ids(spark, root), "file_name", "art_no")
    assert {k: v["id"] for k, v in ids.items()} == {
        ("a.DOCX", 0): 0, ("a.DOCX", 1): 1, ("b.DOCX", 0): 2, ("b.DOCX", 1): 3,
        ("c.DOCX", 0): 4, ("c.DOCX", 1): 5, ("c.DOCX", 2): 6, ("c.DOCX", 3): 7}


def test_odd_articles(spark, root):
    arts = by_key(ja.parse_articles(spark, root), "file_name", "art_no")
    c0 = arts[("c.DOCX", 0)]
    assert c0["date"] is None  # 31 February
    assert (c0["section"], c0["page"]) == ("A;S. 1", None)
    assert c0["byline"] == "X; Y"
    # Body in row 3 ends the header after two lines: the article is reported instead.
    rejects = by_key(ja.header_rejects(spark, root), "file_name", "art_no")
    assert rejects[("c.DOCX", 1)]["n_header_lines"] == 2
    assert ("c.DOCX", 1) not in arts
    c2 = arts[("c.DOCX", 2)]
    assert (c2["date"], c2["section"], c2["page"]) == (dt.date(2021, 3, 3), "Nur", None)
    c3 = arts[("c.DOCX", 3)]  # unclosed tail of the file is an article
    assert c3["date"] == dt.date(2021, 3, 3)
    assert (c3["section"], c3["subsection"]) == ("A; B; C; D; E", None)


def test_boilerplate_sentences_and_urls(spark, root):
    edges = ja.boilerplate_paragraphs(spark, root).collect()
    assert sum(r.n for r in edges) == 4  # two from a.DOCX#0, two from b.DOCX#1
    sents = [r.sent for r in ja.article_sentences(spark, root).collect()
             if (r.file_name, r.art_no) == ("a.DOCX", 0)]
    assert len(sents) == 3
    urls = [r.sent for r in ja.url_sentences(spark, root).collect() if r.file_name == "a.DOCX"]
    assert urls == sents[1:] or sorted(urls) == sorted(sents[1:])
    stripped = by_key(ja.strip_body_urls(spark, root), "file_name", "art_no")[("a.DOCX", 0)]["text"]
    assert stripped == "Der Etat wackelt. Mehr dazu () online.\nQuelle https://example.org/b"


def test_text_frame_keys(spark, root):
    texts = by_key(ja.prepare_text(spark, root), "file_name", "art_no")
    assert (texts[("a.DOCX", 0)]["pub"], texts[("a.DOCX", 0)]["sec"]) == ("ts", "Berlin-Brandenburg-B")
    assert (texts[("b.DOCX", 0)]["pub"], texts[("b.DOCX", 0)]["sec"]) == ("welt", "Politik-Ausland")
    assert (texts[("b.DOCX", 1)]["pub"], texts[("b.DOCX", 1)]["sec"]) == (None, "Kultur")


def test_inventory_counts_every_article_once(spark, root):
    inv = ja.section_inventory(spark, root).collect()
    assert sum(r.subsec_n for r in inv) == ja.parse_articles(spark, root).count()


def test_store_round_trip_loses_nothing(spark, root):
    assert spark_rows(ja.article_store(spark, root)) == spark_rows(ja.parse_articles(spark, root))
