"""Reports over the article table and the hand-coded section review.

All are aggregates whose partial (map-side) step shrinks the data before the
shuffle, so a publication, section or repeated text holding a large share of
all articles does not overload one task. Shares are computed on the small
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presspanel.functions.numbers import rounded_share
from presspanel.functions.text import count_matches, edge_paragraphs, text_fingerprint
from presspanel.sources.review import review_order

INVENTORY_KEYS = ["publication", "section", "subsection", "page_section_prefix"]

#: Default pattern of the body-text search: a phrase at the very end of the text.
DEFAULT_SEARCH_PATTERN = "Mittwoch, 21. Juli, 18.30 Uhr$"


def duplicate_articles(articles: DataFrame) -> DataFrame:
    """Groups of articles equal in title, publication, date and text (null equals null).

    One row per group of two or more copies, named by its smallest
    ``(file_name, art_no)``, with the group size and the number of files.
    Texts are compared through their fingerprint, so the body text itself
    never enters the shuffle.
    """
    keys = ["title", "publication", "date", text_fingerprint("text").alias("text_key")]
    groups = articles.groupBy(*keys).agg(
        F.min(F.struct("file_name", "art_no")).alias("first"),
        F.count("*").alias("n_copies"),
        F.count_distinct("file_name").alias("n_files"),
    )
    return (groups.filter(F.col("n_copies") >= 2)
            .select("first.file_name", "first.art_no", "n_copies", "n_files"))


def section_inventory(articles: DataFrame) -> DataFrame:
    """Articles per publication, section, subsection and page prefix, with section totals.

    Ordered by publication, then section total and subsection count
    descending, nulls last, as the review table is written.
    """
    counts = articles.groupBy(*INVENTORY_KEYS).agg(F.count("*").alias("subsec_n"))
    per_section = Window.partitionBy("publication", "section")
    return order_inventory(counts.withColumn("sec_n", F.sum("subsec_n").over(per_section)))


def order_inventory(inventory: DataFrame) -> DataFrame:
    """The inventory in the order of the review table."""
    return inventory.orderBy(*review_order())


def political_totals(review: DataFrame) -> DataFrame:
    """Articles per hand-coded class ``pol``; null is a class, null counts add nothing."""
    return (review.groupBy("pol")
            .agg(F.coalesce(F.sum("subsec_n"), F.lit(0)).cast("long").alias("n_pol")))


def political_share(review: DataFrame) -> DataFrame:
    """Each class's share of all reviewed articles, not rounded; null if there are none."""
    totals = political_totals(review)
    # One row per class: the unpartitioned window sees a handful of rows.
    return totals.withColumn("p", F.try_divide("n_pol", F.sum("n_pol").over(Window.partitionBy())))


def political_share_by_outlet(review: DataFrame) -> DataFrame:
    """Within each publication, each class's share, rounded half-even to two places."""
    totals = (review.groupBy("publication", "pol")
              .agg(F.coalesce(F.sum("subsec_n"), F.lit(0)).cast("long").alias("n_pol")))
    outlet_total = F.sum("n_pol").over(Window.partitionBy("publication"))
    return totals.withColumn("p", rounded_share(F.col("n_pol"), outlet_total, 2))


def boilerplate_paragraphs(articles: DataFrame) -> DataFrame:
    """How often each text is the first or last paragraph of a multi-paragraph body."""
    edges = articles.select("publication", F.inline(edge_paragraphs("text")))
    return edges.groupBy("publication", "pos", "text").agg(F.count("*").alias("n"))


def search_pattern(pattern: str) -> str:
    """Java form of a search pattern: '.' stops only at '\\n', a final '$' is the text end."""
    if pattern.endswith("$") and not pattern.endswith("\\$"):
        pattern = pattern[:-1] + r"\z"
    return "(?d)" + pattern


def search_articles(articles: DataFrame, pattern: str = DEFAULT_SEARCH_PATTERN) -> DataFrame:
    """Articles whose body text contains a match of ``pattern`` (case-sensitive)."""
    return (articles.filter(F.col("text").rlike(search_pattern(pattern)))
            .select("file_name", "art_no", "publication", "date", "title"))


def articles_by_outlet_month(articles: DataFrame) -> DataFrame:
    """Articles per publication and month, and distinct (title, text) pairs among them."""
    return (articles.groupBy("publication", F.trunc("date", "month").alias("month"))
            .agg(F.count("*").alias("n"),
                 F.count_distinct(F.struct("title", text_fingerprint("text"))).alias("n_distinct")))


def unparsed_dates(articles_raw: DataFrame) -> DataFrame:
    """Article dates and load dates present in the export that could not be read.

    Expects the article table with raw texts (``keep_raw=True``).
    """
    date = (articles_raw.filter(F.col("date_line").isNotNull() & F.col("date").isNull())
            .select("file_name", "art_no", F.lit("date").alias("field"), F.col("date_line").alias("raw")))
    load = (articles_raw.filter(F.col("raw_load_date").isNotNull() & F.col("load_date").isNull())
            .select("file_name", "art_no", F.lit("load_date").alias("field"),
                    F.col("raw_load_date").alias("raw")))
    return date.unionByName(load)


def section_layout_audit(articles_raw: DataFrame) -> DataFrame:
    """Articles per count of ';' in the section field, and whether a layout exists for it."""
    with_section = articles_raw.filter(F.col("has_section"))
    k = count_matches("raw_section", ";")
    return (with_section.groupBy(k.alias("k")).agg(F.count("*").alias("n_articles"))
            .withColumn("has_layout", F.when(F.col("k").isNotNull(), F.col("k").isin(1, 2, 3))))


def in_political_sections(articles: DataFrame, review: DataFrame) -> DataFrame:
    """The articles, with all columns, from sections that coders marked political (``pol`` = 1).

    A semi-join on the four inventory keys with null equal to null, so an
    article is kept once however many review rows match.
    """
    political = review.filter(F.col("pol") == 1).select(*INVENTORY_KEYS).distinct()
    cond = [articles[k].eqNullSafe(political[k]) for k in INVENTORY_KEYS]
    return articles.join(political, cond, "left_semi")


def political_articles(articles: DataFrame, review: DataFrame) -> DataFrame:
    """Key, publication, section and date of the articles from political sections."""
    return in_political_sections(articles, review).select("file_name", "art_no", "publication", "section", "date")
