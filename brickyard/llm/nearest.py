"""Nearest neighbours by inner product: a block matrix join with 8-bit tiles.

Queries and candidates are dealt into blocks, and every pair of blocks is a tile. A tile
first multiplies 8-bit roundings of the vectors. The rounding errors bound how far each
product can be off, so only pairs that may still be among the nearest are computed again
from the original components, in double precision. A heap per query keeps the nearest of
all tiles that a task has seen. The result equals a full comparison.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brickyard.llm.vectors import matrix, usable

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
_PAIRS_AT_ONCE = 1 << 17
_SCHEMA = "query_id long, near array<struct<below: double, vec_id: long>>"


def _pack(group: pa.Table) -> pa.Table:
    """One row for a block: its ids in ascending order and its components."""
    order = np.argsort(group["vec_id"].to_numpy(), kind="stable")
    ids, rows = group["vec_id"].to_numpy()[order], matrix(group["embedding"])[order]
    return pa.table({"block": group["block"][:1], "dims": group["dims"][:1],
                     "ids": pa.array([ids.tobytes()], pa.binary()),
                     "data": pa.array([rows.astype(np.float64 if rows.dtype == np.float64 else np.float32).tobytes()], pa.binary())})


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    count = max(1, math.ceil(rows.count() / size))
    block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(count)).cast("int")
    packed = rows.withColumn("block", block).groupBy("block", "dims").applyInArrow(
        _pack, "block int, dims int, ids binary, data binary")
    return packed, count


def _rounded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scale, the length of the original and of what rounding lost."""
    rows = rows.astype(np.float64)
    scale = np.abs(rows).max(axis=1) / 127
    small = np.rint(rows / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(rows, axis=1), np.linalg.norm(rows - small * scale[:, None], axis=1)


def _whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit rows: single precision holds the sums of 1024 dimensions, double precision their total."""
    out = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1024):
        part = slice(at, at + 1024)
        out += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return out


def _few_copies(rows: np.ndarray, k: int) -> np.ndarray:
    """Of equal vectors, which come by ascending id, only the first k + 1 can matter."""
    _, group = np.unique(np.ascontiguousarray(rows).view(f"V{rows.dtype.itemsize * rows.shape[1]}").ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    begin = np.searchsorted(group[order], group[order])
    return np.sort(order[np.arange(len(order)) - begin <= k])


def _nearest_in_tile(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
                     best: dict[int, list[tuple[float, int]]]) -> None:
    """Merge a tile into ``best``: per query up to k pairs (negated product, id), best first."""
    few = _few_copies(rows, k)
    ids, rows = ids[few], rows[few]
    small_q, scale_q, norm_q, lost_q = _rounded(q)
    small, scale, norm, lost = _rounded(rows)
    product = _whole_products(small_q, small) * scale_q[:, None] * scale
    error = (lost_q[:, None] * norm + (norm_q + lost_q)[:, None] * lost) * (1 + 1e-9) + 1e-12 * norm_q[:, None] * norm
    own = q_ids[:, None] == ids
    floor = np.where(own, -np.inf, product - error)
    reach = -np.partition(-floor, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(q), -np.inf)
    seen = np.array([-b[-1][0] if len(b := best.get(i, ())) == k else -np.inf for i in q_ids.tolist()])
    left, right = np.nonzero((product + error >= np.maximum(reach, seen)[:, None]) & ~own)
    exact = np.empty(len(left))
    for at in range(0, len(left), _PAIRS_AT_ONCE):
        part = slice(at, at + _PAIRS_AT_ONCE)
        exact[part] = np.einsum("ij,ij->i", q[left[part]].astype(np.float64), rows[right[part]].astype(np.float64))
    ends = np.searchsorted(left, np.arange(len(q) + 1))
    below, found = (-exact).tolist(), ids[right].tolist()
    for i, query in enumerate(q_ids.tolist()):
        a, b = ends[i], ends[i + 1]
        if a < b:
            best[query] = heapq.nsmallest(k, [*best.get(query, ()), *zip(below[a:b], found[a:b])])


def _tiles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                tile = {name: batch[name][row].as_py() for name in batch.schema.names}
                q_ids, ids = (np.frombuffer(tile[name], dtype=np.int64) for name in ("q_ids", "ids"))
                q, rows = (np.frombuffer(tile[data], dtype=f"f{len(tile[data]) // tile['dims'] // len(of)}").reshape(len(of), -1)
                           for data, of in (("q_data", q_ids), ("data", ids)))
                _nearest_in_tile(q_ids, q, ids, rows, k, best)
        if best:
            flat = [pair for near in best.values() for pair in near]
            pairs = pa.StructArray.from_arrays([pa.array([p[0] for p in flat], pa.float64()),
                                                pa.array([p[1] for p in flat], pa.int64())], names=["below", "vec_id"])
            offsets = np.append(0, np.cumsum([len(near) for near in best.values()])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pairs)],
                                             names=["query_id", "near"])
    return run


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties to the
    smaller id. A query is not its own neighbour. Vectors that are null, empty or zero, or
    hold a null or non-finite component take no part, nor do null ids. Vectors of another
    length are not compared. A repeated query id is answered once, for its smallest
    vector; repeated candidates count each. Fewer candidates give fewer rows.
    """
    once = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked, n_asked = _blocks(usable(once), QUERY_BLOCK)
    given, n_given = _blocks(usable(vectors), CANDIDATE_BLOCK)
    # Dealt by tile, both sides spread evenly, however few blocks one of them has.
    left = (asked.select("dims", F.col("block").alias("of_query"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_given - 1)))))
    right = given.withColumn("of_query", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
    tiles = left.join(right, ["dims", "block", "of_query"]).select("dims", "q_ids", "q_data", "ids", "data")
    merged = (tiles.mapInArrow(_tiles(k), _SCHEMA).groupBy("query_id")
              .agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near")))
    return (merged.select("query_id", F.posexplode("near").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score")))
