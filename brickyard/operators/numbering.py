"""Gap-free row numbers in a total order, without a single-task window.

``row_number() OVER (ORDER BY ...)`` has no partitioning, so Spark runs it in one task
over the whole input. :func:`number_rows` gives the same numbers in two phases:

1. range-partition and sort the rows by the order, and tag each row with its
   partition and its position inside the partition (one distributed sort);
2. count rows per partition, turn the counts into running offsets (one small table,
   one row per partition, so broadcasting it is safe), and add the offset.

The tagged rows are checkpointed to the shared checkpoint folder before the counts are
taken, so a recomputed task cannot move a row between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from brickyard.session import checkpoint_root, shuffle_partitions

_PART, _POS, _OFFSET, _TOTAL = "__part", "__pos", "__offset", "__total"


def number_rows(df: DataFrame, order: list[Column | str], id_col: str, start: int = 1,
                partitions: int | None = None, total_col: str | None = None, dealt_by: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (ascending, NULLs first).

    Rows that tie on ``order`` get distinct numbers in an unspecified order, so callers
    pass a unique order when the numbers must be reproducible. With ``total_col`` every
    row also carries the number of rows, taken from the same per-partition counts, so
    callers that cut by the total need no separate count.

    Spark samples the keys in its driver to find the ranges. A long order can be dealt by
    its first ``dealt_by`` keys alone, which keeps the sample small; rows that agree in
    these are sorted in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(n, *keys[:dealt_by]).sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET),
                            F.sum("__n").over(Window.partitionBy()).alias(_TOTAL))
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    numbered = (tagged.join(F.broadcast(offsets), _PART)
                .withColumn(id_col, F.col(_OFFSET) + local + F.lit(start)))
    if total_col:
        numbered = numbered.withColumn(total_col, F.col(_TOTAL))
    return numbered.drop(_PART, _POS, _OFFSET, _TOTAL)


def seeded_positions(df: DataFrame, seed_key: Column, tie_key: Column | str,
                     pos_col: str = "position", total_col: str | None = None) -> DataFrame:
    """0-based positions in a reproducible random order: ``seed_key``, then ``tie_key``."""
    return number_rows(df, [seed_key, tie_key], pos_col, start=0, total_col=total_col)
