"""Joins that pair rows of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def pairs_within_group(df: DataFrame, group_col: str, id_col: str,
                       left_prefix: str = "a_", right_prefix: str = "b_") -> DataFrame:
    """Every unordered pair of rows sharing ``group_col``, once, smaller id on the left.

    This is an equi-join on the group plus ``a.id < b.id``; its output grows with the
    square of the group size, so callers choose groups to be small.
    """
    cols = [c for c in df.columns if c != group_col]
    left = df.select(group_col, *[F.col(c).alias(left_prefix + c) for c in cols])
    right = df.select(F.col(group_col).alias("__g"), *[F.col(c).alias(right_prefix + c) for c in cols])
    return (left.join(right, (F.col(group_col) == F.col("__g"))
                      & (F.col(left_prefix + id_col) < F.col(right_prefix + id_col)))
            .drop("__g"))
