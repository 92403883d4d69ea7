"""Gap-free 0-based row numbers at any scale.

`row_number()` over an unpartitioned window pulls every row into one task.
Instead the rows are sorted with a range-partitioned sort (when an order is
given), checkpointed so their partitions are fixed, and numbered inside each
partition; a small table with one count per partition turns those local
numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import checkpointed


def with_ordinal(df: DataFrame, name: str = "ordinal", order=None) -> DataFrame:
    """Prefix `df` with a 0-based, gap-free ordinal column `name`.

    With `order` (a list of columns) the ordinal follows that total order;
    rows equal in every sort key are numbered in an arbitrary but fixed way.
    The result is backed by a reliable checkpoint, so recomputing a lost
    partition gives the same numbers.
    """
    cols = df.columns
    # Rows equal in every sort key are interchangeable; a seeded random last
    # key spreads a large run of such rows over several range partitions
    # instead of one. The checkpoint below fixes the order it produced.
    ordered = df.orderBy(*order, F.rand(17)) if order else df
    fixed = checkpointed(ordered)
    tagged = fixed.select(
        *[F.col(f"`{c}`") for c in cols],
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # One row per partition: bounded by the partition count, not the data.
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + local).alias(name), *[F.col(f"`{c}`") for c in cols]
    )
