"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def is_complete(vector: Column) -> Column:
    """False for vectors that are null or hold a null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def is_usable(vector: Column) -> Column:
    """False for vectors that are null, empty or zero, or hold a null or non-finite component."""
    return is_complete(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and ``dims`` of the rows that can be compared."""
    return (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding")))
            .withColumn("dims", F.size("embedding")))


def usual_length(vectors: DataFrame) -> tuple[int, int]:
    """The length that most vectors have (the longer of two equally common), and how many have it."""
    lengths = vectors.groupBy(F.size("embedding").alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.where("dims > 0").orderBy(F.desc("n"), F.desc("dims")).first()
    return (usual.dims, usual.n) if usual else (0, 0)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)
