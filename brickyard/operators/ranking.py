"""Best rows, ranks and top-k within groups.

Picking one row per group is written as a ``min`` over a struct whose leading fields
are the sort key. That is an ordinary aggregate: Spark combines it map-side before the
shuffle, so a group holding a third of all rows costs no more than any other group and
is never sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def asc_nulls_last(col: Column | str) -> list[Column]:
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def desc_nulls_last(col: Column | str) -> list[Column]:
    """Sort-key fields that put larger numbers first and NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), -c]


def desc_flag(col: Column | str) -> list[Column]:
    """Sort-key fields that put true before false, NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), ~c]


def pick_first(df: DataFrame, keys: list[str], sort_key: list[Column],
               carry: list[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``sort_key`` is smallest, with ``carry`` columns.

    Build descending or NULLs-last orders with :func:`asc_nulls_last`,
    :func:`desc_nulls_last` and :func:`desc_flag`. Ties on the whole sort key go to
    the smallest ``carry`` values.
    """
    fields = [k.alias(f"__k{i}") for i, k in enumerate(sort_key)]
    fields += [F.col(c).alias(c) for c in carry]
    best = F.min(F.struct(*fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carry])


def rank_in_group(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Position 1, 2, ... within each group following ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group; Spark plans this with a per-group limit."""
    return rank_in_group(df, keys, order, "__rank").filter(F.col("__rank") <= k).drop("__rank")
