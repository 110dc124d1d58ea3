"""Levels per day, such as head counts, added up from the changes that make them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def fill_gaps(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Extend each version of ``key`` to the day before its next one starts.

    Rows that start on the same day belong to one version and end alike.
    """
    later = Window.partitionBy(key).orderBy(F.unix_date(start).desc()).rangeBetween(Window.unboundedPreceding, -1)
    return versions.withColumn(end, F.coalesce(F.date_sub(F.min(start).over(later), 1), F.col(end)))


def daily_levels(changes: DataFrame, key: str, day: str, levels: list[str], flows: list[str]) -> DataFrame:
    """One row per ``key`` and day from the key's first change to its last.

    ``levels`` hold what each change adds or takes away and become running totals.
    ``flows`` are summed on their own day and 0 on days without a change. The changes are
    summed per key and day first, so a window holds one row per day, whatever their number.
    """
    summed = changes.groupBy(key, day).agg(*[F.sum(c).alias(c) for c in [*levels, *flows]])
    by_day = Window.partitionBy(key).orderBy(day)
    until = F.coalesce(F.date_sub(F.lead(day).over(by_day), 1), F.col(day))
    running = summed.select(key, F.col(day).alias("__changed"), until.alias("__until"),
                            *[F.sum(c).over(by_day).alias(c) for c in levels], *flows)
    days = running.withColumn(day, F.explode(F.sequence("__changed", "__until")))
    own = F.col(day) == F.col("__changed")
    return days.select(key, day, *levels, *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in flows])
