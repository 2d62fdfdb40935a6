"""Column expressions for export text: blanks, keys, sections, pages, URLs, sentences.

All are built-in Spark expressions (JVM-side, inside whole-stage codegen). Java
regular expressions need ``(?U)`` for ``\\s`` to include Unicode spaces such as
U+00A0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closing characters that may follow a sentence end: ) ] " “ ” » «
SENTENCE_CLOSERS = ')\\]"“”»«'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_visible_text(col: Column | str) -> Column:
    """True when the text has a character that is not (Unicode) white space; null stays null."""
    return _c(col).rlike(r"(?U)\S")


def text_fingerprint(col: Column | str) -> Column:
    """Fixed-size stand-in for a long text in grouping and distinct keys.

    The character length and the 32-byte SHA-256 digest of the UTF-8 text; a
    null text gives null. Equal texts have equal fingerprints; two different
    texts of the same length sharing a digest is not a practical concern. A
    shuffle keyed by the fingerprint moves a few dozen bytes per row instead
    of the whole text.
    """
    c = _c(col)
    return F.when(c.isNotNull(), F.struct(F.length(c).alias("len"), F.unhex(F.sha2(c, 256)).alias("sha")))


def squish(col: Column | str) -> Column:
    """Trim and collapse each run of (Unicode) white space to one space."""
    return F.trim(F.regexp_replace(_c(col), r"(?U)\s+", " "))


def clean_key(col: Column | str) -> Column:
    """Snake-case field name: lower case, runs of non letters/digits to '_', no edge '_'.

    ``Load-Date`` gives ``load_date``.
    """
    underscored = F.regexp_replace(F.lower(_c(col)), r"[^\p{L}\p{Nd}]+", "_")
    return F.regexp_replace(underscored, r"^_+|_+$", "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of each word, lower-case the rest, with Unicode word breaks.

    ``BERLIN-BRANDENBURG`` gives ``Berlin-Brandenburg``, ``POLITIK;S. 4`` gives ``Politik;S. 4``.
    """
    return F.collate(F.initcap(F.collate(_c(col), "UNICODE")), "UTF8_BINARY")


def count_matches(col: Column | str, pattern: str) -> Column:
    """Number of non-overlapping matches of ``pattern``; null for null input."""
    return F.regexp_count(_c(col), F.lit(pattern)).cast("int")


def leading_int(col: Column | str) -> Column:
    """Leading ASCII digits as an int; null when there are none or they overflow."""
    return F.regexp_substr(_c(col), F.lit(r"^[0-9]+")).try_cast("int")


def page_number(col: Column | str) -> Column:
    """Digits ending the raw page text as an int, else null."""
    return F.regexp_substr(_c(col), F.lit(r"[0-9]+$")).try_cast("int")


def page_prefix(col: Column | str) -> Column:
    """ASCII letters directly before the digits that end the raw page text, else null."""
    return F.regexp_substr(_c(col), F.lit(r"[A-Za-z]+(?=[0-9]+$)"))


def normalize_section(col: Column | str) -> Column:
    """Drop a final `` FQT:FRÜH`` / `` FQT:SPÄT`` edition mark, then title-case."""
    return title_case(F.regexp_replace(_c(col), r"(?U)\sFQT:(FRÜH|SPÄT)$", ""))


def strip_urls(col: Column | str, at_end: bool = False) -> Column:
    """Remove each http(s) address directly followed by ')', ']' or white space.

    The following character stays. An address at the very end of the text
    stays too unless ``at_end`` is true.
    """
    follow = r"(?=[)\]\s]|$)" if at_end else r"(?=[)\]\s])"
    return F.regexp_replace(_c(col), r"(?U)https?://[^)\]\s]+" + follow, "")


def has_url(col: Column | str) -> Column:
    """True when 'http://' or 'https://' is followed by '!', 'a'-'z' or a character from '$' to '_'."""
    return _c(col).rlike(r"https?://[!$-_a-z]")


def split_sentences(col: Column | str) -> Column:
    """Array of sentences of a text, case and punctuation kept.

    Control white space, U+0085 and Unicode space separators become spaces.
    A sentence ends after '!' or '?' (plus closers) followed by spaces, and
    after '.' (plus closers) followed by spaces and a character that is not a
    lower-case letter. Pieces are trimmed and empty ones dropped.
    """
    spaced = F.regexp_replace(_c(col), r"[\t-\r\x{85}\p{Z}]", " ")
    marked = F.regexp_replace(spaced, "([!?][" + SENTENCE_CLOSERS + "]*) +", "$1\n")
    marked = F.regexp_replace(marked, r"(\.[" + SENTENCE_CLOSERS + r"]*) +(?=[^ \p{Ll}])", "$1\n")
    pieces = F.transform(F.split(marked, "\n"), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != "")


def edge_paragraphs(col: Column | str) -> Column:
    """Array of (pos, text) for the first and last newline-separated paragraph.

    Texts with fewer than two paragraphs give an empty array.
    """
    parts = F.split(_c(col), "\n")
    pair = F.array(F.struct(F.lit("first").alias("pos"), F.get(parts, 0).alias("text")),
                   F.struct(F.lit("last").alias("pos"), F.element_at(parts, -1).alias("text")))
    return F.when(F.size(parts) >= 2, pair).otherwise(F.array().cast(pair_type()))


def pair_type() -> str:
    return "array<struct<pos:string,text:string>>"
