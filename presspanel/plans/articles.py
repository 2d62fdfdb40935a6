"""From paragraph rows of archive exports to the typed article table.

An export file is a sequence of paragraphs; articles are closed by an
``End of Document`` line, and the order comes only from ``para_no``. Only the
article number depends on the whole file; it is counted in blocks of paragraph
numbers (:mod:`presspanel.operators.scan`), so that one bulk file may hold a
large share of all rows. All later steps look at one article at a time: windows
and aggregates keyed by ``(file_name, art_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presspanel.functions.dates import parse_german_date, parse_load_date
from presspanel.functions.text import (clean_key, count_matches, has_visible_text, leading_int,
                                       normalize_section, page_number, page_prefix, squish)
from presspanel.operators.scan import BLOCK_BITS, block_of, earlier_blocks, running_total

# Marker lines of the export layout.
EXPORT_SUFFIX = "DOCX"
END_OF_DOCUMENT = "End of Document"
PDF_LINK = "Link zum PDF-Dokument"
BLOCK_HEADINGS = ("Body", "Graphic", "Classification")
PAGE_PDF_MARKER = "Original Gesamtseiten-PDF"

#: Metadata keys that become typed article columns; all others go to ``meta``.
NAMED_KEYS = ("section", "length", "load_date", "byline", "highlight")

ARTICLE_COLUMNS = ["file_name", "art_no", "title", "publication", "date", "section", "subsection",
                   "page_section_prefix", "page", "issue", "length", "load_date", "byline",
                   "highlight", "text", "meta"]


def export_rows(raw: DataFrame) -> DataFrame:
    """Rows of files read by a run: names ending in ``DOCX`` (case-sensitive)."""
    return raw.filter(F.col("file_name").endswith(EXPORT_SUFFIX))


def export_file_index(raw: DataFrame, file_order: DataFrame) -> DataFrame:
    """One row per read file: its rank by name and its number of distinct paragraphs.

    ``file_order`` is ``(file_name, file_ord)`` from :func:`file_order`.
    """
    counts = (export_rows(raw).groupBy("file_name")
              .agg(F.count_distinct("para_no").alias("n_paragraphs")))
    return counts.join(file_order, "file_name").select("file_name", "file_ord", "n_paragraphs")


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """The rows with equal keys in one of ``tasks`` tasks; without a number, Spark deals them out as its settings say."""
    return rows.repartition(tasks, *keys) if tasks else rows


def clean_paragraphs(raw: DataFrame, bits: int = BLOCK_BITS, tasks: int | None = None) -> DataFrame:
    """De-duplicated, non-blank paragraphs of the read export files.

    Rows repeating ``(file_name, para_no)`` are one paragraph: the one with the
    smallest text (binary order, nulls last) wins. Null, empty and white-space
    only texts are dropped; text is not trimmed.
    """
    return _numbered_delimiters(raw, bits, tasks).select("file_name", "para_no", "content_type", "text")


def _numbered_delimiters(raw: DataFrame, bits: int, tasks: int | None) -> DataFrame:
    """Clean paragraphs with their ``__block`` and ``__ends``, the earlier delimiters in that block.

    De-duplication and counting share one shuffle and one sort by block.
    """
    rows = export_rows(raw).select("file_name", "para_no", "content_type", "text",
                                   block_of("para_no", bits).alias("__block"))
    rows = dealt(rows, tasks, "file_name", "__block")
    block = Window.partitionBy("file_name", "__block")
    copies = block.orderBy("para_no", F.col("text").asc_nulls_last(), F.col("content_type").asc_nulls_last())
    single = (rows.withColumn("__previous", F.lag("para_no").over(copies))
              .filter(~F.col("para_no").eqNullSafe(F.col("__previous")) & has_visible_text("text")))
    earlier = block.orderBy("para_no").rowsBetween(Window.unboundedPreceding, -1)
    is_end = (F.col("text") == END_OF_DOCUMENT).cast("int")
    return single.withColumn("__ends", F.coalesce(F.sum(is_end).over(earlier), F.lit(0))).drop("__previous")


def segment_paragraphs(raw: DataFrame, bits: int = BLOCK_BITS, tasks: int | None = None) -> DataFrame:
    """Clean paragraphs with ``art_no``, the number of earlier ``End of Document`` lines in the file.

    Delimiters are counted per block of paragraph numbers; a running sum over
    one small row per block tells how many precede each block.
    """
    ends = F.when(F.col("text") == END_OF_DOCUMENT, F.col("para_no"))
    totals = (export_rows(raw).groupBy("file_name", block_of("para_no", bits).alias("__block"))
              .agg(F.count_distinct(ends).alias("__n")))
    before = earlier_blocks(totals, ["file_name"], "__block", "__n", "__before")
    return (_numbered_delimiters(raw, bits, tasks).join(before, ["file_name", "__block"])
            .select("file_name", (F.col("__before") + F.col("__ends")).cast("long").alias("art_no"),
                    "para_no", "text"))


LINE_COLUMNS = ["file_name", "art_no", "line_no", "para_no", "tx_type", "text"]


def article_lines(segments: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines of the articles with a body, tagged title, meta or body.

    Block headings, graphics, delimiters, PDF links and each article's fourth
    line are dropped. Returns ``file_name, art_no, line_no, para_no, tx_type,
    text, field``; ``line_no`` numbers the remaining lines of each article from
    1 and ``field`` numbers metadata fields (a meta line with ':' opens one; see
    :func:`metadata_fields`). Every step looks at one article, so all of them
    share one shuffle and one sort.
    """
    article = Window.partitionBy("file_name", "art_no").orderBy("para_no")
    so_far = article.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = article.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    text = F.col("text")
    kept = dealt(segments.filter(~text.isin(END_OF_DOCUMENT, PDF_LINK)), tasks, "file_name", "art_no")
    tag = (F.when(F.col("__r") == 1, "title").when(F.col("__r") == 4, "meta")
           .when(text == "Body", "body").when(text == "Graphic", "graphic")
           .when(text == "Classification", "meta"))
    tagged = (kept.withColumn("__r", F.row_number().over(article))
              .withColumn("tx_type", F.last(tag, ignorenulls=True).over(so_far)))
    with_body = (tagged.withColumn("__body", F.max(F.col("tx_type") == "body").over(whole))
                 .filter(F.col("__body") & ~text.isin(*BLOCK_HEADINGS) & (F.col("tx_type") != "graphic")))
    opens = ((F.col("tx_type") == "meta") & text.contains(":")).cast("int")
    n = F.col("__n")
    return (with_body.withColumn("__n", F.row_number().over(article)).filter(n != 4)
            .withColumn("field", F.sum(opens).over(so_far))
            .withColumn("line_no", F.when(n > 4, n - 1).otherwise(n).cast("int"))
            .select(*LINE_COLUMNS, "field"))


def article_segments(segments: DataFrame, file_order: DataFrame) -> DataFrame:
    """Running article id across all read files in file-name order.

    ``id`` counts all segments of earlier files plus ``art_no``; dropped
    articles keep their id, leaving gaps.
    """
    found = segments.select("file_name", "art_no").distinct()
    per_file = found.groupBy("file_name").agg(F.count("*").alias("n_segments")).join(file_order, "file_name")
    offsets = running_total(per_file, [], "file_ord", "n_segments", "__off")
    return (found.join(offsets.select("file_name", "__off"), "file_name")
            .select("file_name", "art_no", (F.col("__off") + F.col("art_no")).cast("long").alias("id")))


def _title_aggs() -> list[Column]:
    is_title = F.col("tx_type") == "title"

    def at(n: int) -> Column:
        return F.max(F.when(is_title & (F.col("line_no") == n), F.col("text")))

    return [F.count_if(is_title).cast("int").alias("n_header_lines"),
            at(1).alias("title"), at(2).alias("publication"), at(3).alias("date_line")]


def header_lines(lines: DataFrame) -> DataFrame:
    """Per article with title lines: their count and the first three of them."""
    return (lines.filter(F.col("tx_type") == "title")
            .groupBy("file_name", "art_no").agg(*_title_aggs()))


def article_header(lines: DataFrame) -> DataFrame:
    """Title, publication, date line and parsed date of articles with a three-line header."""
    return (header_lines(lines).filter(F.col("n_header_lines") == 3)
            .select("file_name", "art_no", "title", "publication", "date_line",
                    parse_german_date("date_line").alias("date")))


def header_rejects(lines: DataFrame) -> DataFrame:
    """Articles whose header does not have exactly three lines, for fixing by hand."""
    return (header_lines(lines).filter(F.col("n_header_lines") != 3)
            .select("file_name", "art_no", "n_header_lines", F.col("title").alias("first_line")))


def ordered_concat(value_sql: str, separator_sql: str, order_sql: str) -> Column:
    """``listagg`` of a SQL expression in a given order; null values are skipped."""
    return F.expr(f"listagg({value_sql}, {separator_sql}) WITHIN GROUP (ORDER BY {order_sql})")


def _body_text(cond_sql: str) -> Column:
    return ordered_concat(f"CASE WHEN {cond_sql} THEN text END", "char(10)", "line_no")


_BODY_SQL = f"tx_type = 'body' AND text != '{PAGE_PDF_MARKER}'"


def article_body(lines: DataFrame) -> DataFrame:
    """Body paragraphs of each article joined in order with newlines, without PDF markers."""
    body = lines.filter((F.col("tx_type") == "body") & (F.col("text") != PAGE_PDF_MARKER))
    return (body.groupBy("file_name", "art_no")
            .agg(_body_text("true").alias("text"), F.count("*").cast("int").alias("n_paragraphs")))


def _field_key_value(ftext: Column) -> tuple[Column, Column]:
    """Key (cleaned text before the first ':') and value (squished rest, null without ':')."""
    parts = F.split(ftext, ":", 2)
    return clean_key(F.get(parts, 0)), F.when(ftext.contains(":"), squish(F.get(parts, 1)))


def metadata_fields(lines: DataFrame) -> DataFrame:
    """Meta lines to fields: a line with ':' opens one, others continue the last one.

    Uses the ``field`` numbers of :func:`article_lines`. Returns
    ``file_name, art_no, field, key, value``; ``field`` orders the fields of
    an article.
    """
    fields = (lines.filter(F.col("tx_type") == "meta")
              .groupBy("file_name", "art_no", "field")
              .agg(ordered_concat("text", "'; '", "line_no").alias("ftext")))
    key, value = _field_key_value(F.col("ftext"))
    return fields.select("file_name", "art_no", "field", key.alias("key"), value.alias("value"))


def article_metadata(lines: DataFrame) -> DataFrame:
    """One row per article and cleaned key; repeated keys join their values with '; '."""
    fields = metadata_fields(lines)
    return (fields.groupBy("file_name", "art_no", "key")
            .agg(ordered_concat("value", "'; '", "field").alias("value")))


def section_parts(value: Column) -> list[Column]:
    """Section field to section, subsection, page_section_prefix, page and issue.

    The layout follows the count of ';' (1: section, page; 2: section, page,
    issue; 3: section, subsection, page, issue); pieces are split at ';' plus
    one white-space character. With no layout the whole value is the section.
    """
    k = count_matches(value, ";")
    parts = F.split(value, r"(?U);\s")
    has_layout = k.isin(1, 2, 3)
    section_raw = F.when(has_layout, F.get(parts, 0)).otherwise(value)
    page_raw = F.when(k.isin(1, 2), F.get(parts, 1)).when(k == 3, F.get(parts, 2))
    return [normalize_section(section_raw).alias("section"),
            F.when(k == 3, F.get(parts, 1)).alias("subsection"),
            page_prefix(page_raw).alias("page_section_prefix"),
            page_number(page_raw).alias("page"),
            F.when(k == 2, F.get(parts, 2)).when(k == 3, F.get(parts, 3)).alias("issue")]


def split_section(metadata: DataFrame) -> DataFrame:
    """Parsed section field of each article that has one."""
    sec = metadata.filter(F.col("key") == "section")
    return sec.select("file_name", "art_no", *section_parts(F.col("value")))


def _article_groups(lines: DataFrame) -> DataFrame:
    """One row per article of ``lines``: header lines, body, metadata values and counts.

    A single aggregate, keyed as the lines are partitioned, collects the body and the
    meta lines of each article, so body texts are held once and never sorted again.
    Fields, and then values by key, are built from the few collected meta lines.
    """
    is_meta = F.col("tx_type") == "meta"
    groups = lines.groupBy("file_name", "art_no").agg(
        *_title_aggs(), _body_text(_BODY_SQL).alias("text"), F.count_if(F.expr(_BODY_SQL)).alias("n_body"),
        F.count_if(is_meta).alias("n_meta"),
        F.array_sort(F.collect_list(F.when(is_meta, F.struct("line_no", "field", "text")))).alias("__lines"))
    # A field starts at each line with another number than the line before.
    meta, starts, fields, keys = (F.col(c) for c in ("__lines", "__starts", "__fields", "__keys"))
    places = F.when(F.size(meta) > 0, F.sequence(F.lit(0), F.size(meta) - 1))
    starting = F.filter(places, lambda i: (i == 0) | (F.get(meta, i)["field"] != F.get(meta, i - 1)["field"]))

    def field_text(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get(starts, i + 1), F.size(meta))
        return F.array_join(F.slice(meta["text"], start + 1, end - start), "; ")

    def key_value(text: Column) -> Column:
        key, value = _field_key_value(text)
        return F.struct(key.alias("key"), value.alias("value"))

    def joined(key: Column) -> Column:
        values = F.filter(F.transform(F.filter(fields, lambda f: f["key"] == key), lambda f: f["value"]), F.isnotnull)
        return F.when(F.size(values) > 0, F.array_join(values, "; "))

    values = F.col("__values")
    return (groups.withColumn("__starts", starting)
            .withColumn("__fields", F.transform(F.transform(starts, field_text), key_value))
            .withColumn("__keys", F.array_sort(F.array_distinct(fields["key"])))
            .withColumn("__values", F.map_from_arrays(keys, F.transform(keys, joined)))
            .select("file_name", "art_no", "n_header_lines", "title", "publication", "date_line", "text", "n_body",
                    "n_meta", F.map_contains_key(values, "section").alias("has_section"),
                    *[values[k].alias(f"m_{k}") for k in NAMED_KEYS],
                    F.coalesce(F.map_filter(values, lambda k, _: ~k.isin(*NAMED_KEYS)),
                               F.create_map().cast("map<string,string>")).alias("meta")))


def _complete() -> Column:
    """A three-line header, at least one metadata field and a body line."""
    return (F.col("n_header_lines") == 3) & (F.col("n_body") > 0) & (F.col("n_meta") > 0)


def _typed(groups: DataFrame, keep_raw: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Article groups to the typed article columns (plus ``extra`` columns kept as they are)."""
    parts = [F.when(F.col("has_section"), c) for c in section_parts(F.col("m_section"))]
    names = ["section", "subsection", "page_section_prefix", "page", "issue"]
    raw = ([F.col("date_line"), F.col("has_section"),
            F.when(F.col("has_section"), F.col("m_section")).alias("raw_section"),
            F.col("m_load_date").alias("raw_load_date")] if keep_raw else [])
    return groups.select(
        "file_name", "art_no", "title", "publication", parse_german_date("date_line").alias("date"),
        *[p.alias(n) for p, n in zip(parts, names)],
        leading_int("m_length").alias("length"),
        parse_load_date("m_load_date").alias("load_date"),
        F.col("m_byline").alias("byline"), F.col("m_highlight").alias("highlight"),
        "text", "meta", *raw, *extra,
    )


def parse_articles(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed article table: header, metadata, parsed section and body.

    An article needs a three-line header, at least one metadata field and a
    body line (see :func:`_article_groups` for the single pass over the
    lines). With ``keep_raw`` the unparsed ``date_line``, ``raw_section`` and
    ``raw_load_date`` texts and the ``has_section`` flag are kept for audits.
    """
    return _typed(_article_groups(lines).filter(_complete()), keep_raw)


#: Values of ``status`` in the landed article table.
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def articles_for_landing(lines: DataFrame) -> DataFrame:
    """Complete articles and articles with a malformed header, tagged for one write.

    ``status`` is ``accepted`` for rows of the article table and
    ``quarantined`` for articles whose header does not have exactly three
    lines (kept with ``n_header_lines`` for fixing by hand); other incomplete
    articles are dropped. Writing this partitioned by ``status`` lands the
    article table and its quarantine from one pass over the lines.
    """
    status = (F.when(F.col("n_header_lines") != 3, F.lit(QUARANTINED))
              .when(_complete(), F.lit(ACCEPTED)))
    tagged = _article_groups(lines).withColumn("status", status).filter(F.col("status").isNotNull())
    return _typed(tagged, extra=("n_header_lines", "status"))


def headers_for_landing(lines: DataFrame) -> DataFrame:
    """Header rows of all articles tagged ``accepted`` (three lines) or ``quarantined``."""
    status = F.when(F.col("n_header_lines") == 3, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    return header_lines(lines).select(
        "file_name", "art_no", "title", "publication", "date_line",
        parse_german_date("date_line").alias("date"), "n_header_lines", status.alias("status"))
