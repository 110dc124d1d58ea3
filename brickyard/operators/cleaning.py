"""Column-level cleaning: names and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from brickyard.functions import fingerprint


def lowercase_columns(df: DataFrame, except_cols: list[str] | None = None) -> DataFrame:
    """Lower-case column names; ``except_cols`` keep their names and move first."""
    keep = list(except_cols or [])
    unknown = [c for c in keep if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    rest = [c for c in df.columns if c not in keep]
    return df.select(*[F.col(f"`{c}`") for c in keep],
                     *[F.col(f"`{c}`").alias(c.lower()) for c in rest])


def add_fingerprint(df: DataFrame, except_cols: list[str], out_col: str = "concatenated") -> DataFrame:
    """Keep ``except_cols`` and add one text fingerprint of all other columns."""
    rest = [c for c in df.columns if c not in except_cols]
    return df.select(*except_cols, fingerprint(rest).alias(out_col))
