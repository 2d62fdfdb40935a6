"""Global ordinals (0, 1, 2, ...) in sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, so partition ``p``
holds a contiguous run of the order. ``monotonically_increasing_id`` encodes
the partition index in its upper bits and the position inside the partition
in its lower 33 bits. The rows are stored with that id; counting the stored
rows of each partition (one small row per partition) and taking the running
total gives each partition's offset, and the ordinal is offset plus position.
Both readers see the same stored rows, whatever the optimizer reuses and
wherever a task runs again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presspanel.session import shared_dir

# monotonically_increasing_id: partition index above bit 33, row position below.
_POSITION_BITS = 33


def global_ordinal(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` (long), the 0-based position of each row in ``order``.

    Rows that are equal in ``order`` take neighbouring positions in either
    order. ``order`` sorts ascending with binary string comparison, nulls first.
    All columns of ``df`` are stored once, so pass no wide ones.
    """
    shared_dir(df.sparkSession)
    stored = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__mid", F.monotonically_increasing_id()).checkpoint())
    pid = F.shiftright("__mid", _POSITION_BITS)
    # One row per partition: a window over all of them sees a few thousand rows at most.
    counts = stored.groupBy(pid.alias("__pid")).agg(F.count("*").alias("__n"))
    upto = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(upto), F.lit(0)).alias("__off"))
    position = F.col("__mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (stored.join(F.broadcast(offsets), pid == F.col("__pid"))
            .select(*df.columns, (F.col("__off") + position).cast("long").alias(name)))
