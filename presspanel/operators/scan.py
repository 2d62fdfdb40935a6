"""Running counts over ordered rows without one task per ordering group.

A running count per file in paragraph order is a window partitioned by file.
When one file holds a large share of all rows, that window runs in one task.
Here the order values are dealt into blocks of ``2 ** BLOCK_BITS`` consecutive
ones: a window counts inside each block, and the counts of all earlier blocks
come from a running sum over one row per block. The plan is the same for every
size, and no window over rows sees more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16


def block_of(order: Column | str, bits: int = BLOCK_BITS) -> Column:
    """The block that an order value (long) lies in."""
    return F.shiftright(order, bits)


def earlier_blocks(totals: DataFrame, by: Sequence[str], block: str, total: str, name: str) -> DataFrame:
    """Replace ``total`` (one row per group and block) by ``name``, its sum over all earlier blocks."""
    earlier = Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*by, block, F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(name))


def running_total(df: DataFrame, by: Sequence[str], order: str, value: str, name: str,
                  bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``name`` (long): the sum of ``value`` over all earlier rows of the same group.

    ``order`` is a long column, unique within a group; null values add nothing.
    """
    blocked = df.withColumn("__block", block_of(order, bits))
    totals = blocked.groupBy(*by, "__block").agg(F.sum(value).alias("__total"))
    before = earlier_blocks(totals, by, "__block", "__total", "__before")
    inside = Window.partitionBy(*by, "__block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counted = blocked.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (counted.join(before, [*by, "__block"])
            .select(*df.columns, (F.col("__before") + F.col("__inside")).cast("long").alias(name)))
