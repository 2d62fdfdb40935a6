"""The section review table: written for hand coding, read back after coding.

The written file is one delimited text file with a header line, values quoted
with '"' when needed (a quote inside a value is doubled) and the literal ``NA``
for null, so a spreadsheet can open it and coders can fill in ``pol``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("publication", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("subsection", T.StringType()),
    T.StructField("page_section_prefix", T.StringType()),
    T.StructField("subsec_n", T.LongType()),
    T.StructField("sec_n", T.LongType()),
    T.StructField("pol", T.IntegerType()),
])

CSV_OPTIONS = {"header": "true", "nullValue": "NA", "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def review_order() -> list[Column]:
    """Publication, then section total and subsection count descending, nulls last."""
    return [F.col("publication").asc_nulls_last(), F.col("sec_n").desc_nulls_last(),
            F.col("subsec_n").desc_nulls_last(),
            *[F.col(k).asc_nulls_last() for k in ("section", "subsection", "page_section_prefix")]]


def write_review_table(inventory: DataFrame, path: str) -> str:
    """Write the inventory plus an empty ``pol`` column as one CSV file in folder ``path``.

    The inventory is an aggregate (one row per section), so a single writer
    task is enough; it sorts the lines by :func:`review_order`. ``path`` must not exist yet. Returns ``path``.
    """
    out = inventory.select(*[F.col(f.name).cast(f.dataType) if f.name != "pol"
                             else F.lit(None).cast(f.dataType).alias("pol")
                             for f in REVIEW_SCHEMA.fields])
    (out.repartition(1).sortWithinPartitions(*review_order()).write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("emptyValue", '""').csv(path))
    return path


def read_review_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a review file written by :func:`write_review_table` (or coded by hand)."""
    return (spark.read.schema(REVIEW_SCHEMA).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def check_review_columns(review: DataFrame) -> DataFrame:
    """Select the review columns by name and check their types.

    Raises ``ValueError`` when a column is missing or holds another kind of
    value (text for a count, say); integer widths are widened or narrowed.
    """
    fields = {f.name: f.dataType for f in review.schema.fields}
    missing = [f.name for f in REVIEW_SCHEMA.fields if f.name not in fields]
    if missing:
        raise ValueError(f"review table lacks columns {missing}")
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    cols = []
    for f in REVIEW_SCHEMA.fields:
        have = fields[f.name]
        if isinstance(f.dataType, T.StringType) != isinstance(have, T.StringType) or (
                not isinstance(f.dataType, T.StringType) and not isinstance(have, numeric)):
            raise ValueError(f"review column {f.name} has type {have.simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return review.select(*cols)


def validate_review(review: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked review rows into accepted and rejected ones.

    A row is accepted when ``pol`` is 0, 1 or null and ``subsec_n`` is not
    negative; repeated rows stay as the coders wrote them.
    """
    checked = check_review_columns(review)
    return checked.filter(_valid()), checked.filter(~_valid())


def _valid():
    return (F.col("pol").isNull() | F.col("pol").isin(0, 1)) & ~F.coalesce(F.col("subsec_n") < 0, F.lit(False))


def tag_review(review: DataFrame) -> DataFrame:
    """Checked review rows with ``status`` ``accepted`` or ``rejected``, for one write."""
    checked = check_review_columns(review)
    return checked.withColumn("status", F.when(_valid(), F.lit("accepted")).otherwise(F.lit("rejected")))
