"""Link near-duplicate embeddings through a neighbour graph.

1. Equal vectors collapse to one with a count.
2. Vectors go to the shards of their nearest cluster centres, several each, so shards
   overlap. Every shard builds a robust-pruned graph (:mod:`brickyard.llm.flat_graph`), and
   a vector's neighbour lists from all its shards are united.
3. Every shard searches the united graph for each of its vectors. Of the shards that two
   linked vectors share, the first one counts the link, so no link counts twice. Only
   counts and one link per group leave a task, never all pairs.
4. An audit compares vectors picked by their ids alone with all others. If the search missed
   links of theirs, it is repeated with more shards per vector. Where that would cost as
   much as comparing all vectors with each other, this is done instead.

A crowded shard is dealt into parts, and every pair of parts is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brickyard.llm import flat_graph
from brickyard.llm.components import connected_components
from brickyard.llm.vectors import matrix, usable
from brickyard.session import checkpoint_root

FIT_SAMPLE = 20_000       # vectors that the centres are fitted on
MOST_CENTRES = 1_000
PER_CENTRE = 400
PART = 1_500              # members of a shard per part
WHOLE_PART = 4_000        # the same when all vectors are compared with each other
AUDITED = 16_000          # vectors compared with all others
LEAST_RECALL = 0.999

_TASK = ["shard", "i", "j"]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)      # keeps squares finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(nodes: DataFrame, count: int) -> np.ndarray:
    """Cluster centres by k-means on at most :data:`FIT_SAMPLE` vectors, the same in every run."""
    sample = nodes.orderBy(F.xxhash64("vec_id", F.lit("centres")), "vec_id").limit(FIT_SAMPLE).select("embedding", "dims").toArrow()
    dims = sample["dims"].to_numpy()
    usual = np.bincount(dims).argmax()
    unit = _unit(matrix(sample["embedding"].filter(pa.array(dims == usual))))
    k = int(np.clip(count // PER_CENTRE, 1, min(MOST_CENTRES, len(unit))))
    centres = unit[np.linspace(0, len(unit) - 1, k).astype(int)]
    for _ in range(8):
        own = np.concatenate([(unit[a:a + 4096] @ centres.T).argmax(axis=1) for a in range(0, len(unit), 4096)])
        total = np.zeros_like(centres)
        np.add.at(total, own, unit)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return centres


def _assign(nodes: DataFrame, centres: np.ndarray, shards: int, part_size: int) -> DataFrame:
    """A row for each of the ``shards`` nearest centres, with the list of them all."""
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        take = min(shards, len(centres))
        for batch in batches:
            dims = batch["dims"].to_numpy()
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                if size == centres.shape[1]:
                    near = np.argsort(-(_unit(matrix(part["embedding"])) @ centres.T), axis=1, kind="stable")[:, :take]
                else:                                           # other lengths have shards of their own
                    near = np.full((part.num_rows, 1), -int(size))
                rows = np.repeat(np.arange(part.num_rows), near.shape[1])
                near = near.astype(np.int32)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * near.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(pa.array(rows)), pa.array(near.ravel()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(near[rows].ravel()))], names=["vec_id", "shard", "shards"])

    placed = nodes.select("vec_id", "embedding", "dims").mapInArrow(run, "vec_id long, shard int, shards array<int>")
    parts = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.col("parts")).cast("int")
    other = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (k != F.col("own")) | (F.col("parts") == 1))
    return (placed.join(parts, "shard").withColumn("own", own).withColumn("other", F.explode(other))
            .select("vec_id", "shard", "shards", "parts", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _neighbour_lists(group: pa.Table) -> pa.Table:
    ids = group["vec_id"].to_numpy()
    lists = flat_graph.build(_unit(matrix(group["embedding"])))
    row, at = np.nonzero(lists >= 0)
    offsets = np.append(0, np.cumsum((lists >= 0).sum(axis=1))).astype(np.int32)
    return pa.table({"vec_id": ids, "near": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[lists[row, at]]))})


def _graph(ids: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Neighbour lists as rows of positions in ``ids``, padded with -1."""
    size = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
    graph = np.full((len(ids), max(1, size.max(initial=1))), -1)
    graph[np.repeat(np.arange(len(ids)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = np.where(
        ids[at] == flat, at, -1)                                # neighbours outside this task are left to others
    return graph


def _all_links(unit: np.ndarray, least: float) -> np.ndarray:
    linked = np.vstack([unit[k:k + 256] @ unit.T >= least for k in range(0, len(unit), 256)])
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


def _share_earlier(a: np.ndarray, b: np.ndarray, shard: int) -> np.ndarray:
    """Whether the shards in each row of ``a`` and ``b`` have one below ``shard`` in common."""
    shared = np.zeros(len(a), dtype=bool)
    for column in a.T:
        shared |= (column < shard) & (column[:, None] == b).any(axis=1)
    return shared


def _search(least: float):
    """Links inside a task, through the graph if there is one and else by comparing all."""
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("vec_id")
        ids, own, copies = (group[c].to_numpy() for c in ("vec_id", "own", "copies"))
        unit, shards = _unit(matrix(group["embedding"])), matrix(group["shards"])
        if "near" in group.column_names:
            linked = flat_graph.range_search(unit, _graph(ids, group["near"].combine_chunks()), least)
        else:
            linked = _all_links(unit, least)
        # A pair inside one part meets in several tasks; the part's next one counts it.
        shard, i, j, parts = (group[c][0].as_py() for c in ("shard", "i", "j", "parts"))
        here = (own == i) & (j == i + 1) | (own == parts - 1) & (i == 0) & (j == parts - 1) | (parts == 1)
        links, others = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
        for k in range(0, len(ids), 256):
            rows = slice(k, k + 256)
            a, b = np.nonzero(linked[rows] & ((own[rows, None] != own) | here[rows, None]))
            first = ~_share_earlier(shards[k + a], shards[b], shard)
            a, b = a[first], b[first]
            others[rows] = np.bincount(a, minlength=len(ids[rows]))
            links[rows] = np.bincount(a, copies[b], minlength=len(ids[rows]))
        return pa.table({"vec_id": ids, "n": links, "others": others, "root": ids[_roots(linked)]})
    return run


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each vector's group."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        front = np.array([start]) if root[start] < 0 else np.zeros(0, int)
        while len(front):
            root[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
    return root


_FOUND = "vec_id long, n long, others long, root long"


def _find_links(nodes: DataFrame, centres: np.ndarray, shards: int, least: float) -> DataFrame:
    placed = _assign(nodes, centres, shards, PART).join(nodes.select("vec_id", "embedding", "copies"), "vec_id").checkpoint()
    lists = placed.groupBy(*_TASK).applyInArrow(_neighbour_lists, "vec_id long, near array<long>")
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return placed.join(united, "vec_id").groupBy(*_TASK).applyInArrow(_search(least), _FOUND).checkpoint()


def _compare_all(nodes: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """Every link, with all vectors of one length in one shard."""
    placed = _assign(nodes, centres[:1], 1, WHOLE_PART).join(nodes.select("vec_id", "embedding", "copies"), "vec_id")
    return placed.groupBy(*_TASK).applyInArrow(_search(least), _FOUND).checkpoint()


def true_links(nodes: DataFrame, least: float) -> DataFrame:
    """Number of distinct vectors that :data:`AUDITED` vectors link with, for those that have any.

    A hash of the id picks the vectors, the same in every run and whatever a search finds.
    """
    chosen = nodes.orderBy(F.xxhash64("vec_id", F.lit("audit")), "vec_id").limit(AUDITED).select("vec_id", "embedding", "dims").toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, dims = shared.value["vec_id"].to_numpy(), shared.value["dims"].to_numpy()
        audited = {size: (np.flatnonzero(dims == size), _unit(matrix(shared.value["embedding"].filter(pa.array(dims == size)))))
                   for size in np.unique(dims)}
        total = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            own = batch["dims"].to_numpy()
            for size in np.unique(own):
                if size in audited:
                    at, unit = audited[size]
                    part = batch.filter(pa.array(own == size))
                    others, names = _unit(matrix(part["embedding"])), part["vec_id"].to_numpy()
                    for k in range(0, len(others), 256):
                        b, a = np.nonzero(others[k:k + 256] @ unit.T >= least)
                        total += np.bincount(at[a[names[k + b] != ids[at[a]]]], minlength=len(ids))
        some = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(total[some])], names=["vec_id", "truth"])

    found = nodes.select("vec_id", "embedding", "dims").mapInArrow(run, "vec_id long, truth long")
    return found.groupBy("vec_id").agg(F.sum("truth").alias("truth")).checkpoint()


def recall(truth: DataFrame, counts: DataFrame) -> float:
    """Mean share of its true links that ``counts`` has for a vector, so no vector outweighs others."""
    share = F.least(F.col("others") / F.col("truth"), F.lit(1.0))
    found = truth.join(counts, "vec_id").agg(F.avg(share)).first()[0]
    return 1.0 if found is None else found


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.sum("n").alias("n"), F.sum("others").alias("others"))


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Group vectors that link at a cosine of ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the row whose id that
    is). Vectors that are null, empty or zero, or hold a null or non-finite component link
    with nothing; nor do vectors of different lengths. Repeated rows link. Other columns
    are ignored. An empty table gives an empty table.
    """
    checkpoint_root(vectors.sparkSession)
    good = usable(vectors)
    nodes = (good.groupBy("embedding", "dims").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint())
    count = nodes.count()
    found = vectors.sparkSession.createDataFrame([], "node long, component long, n long")
    if count:
        centres, shards, truth = fit_centres(nodes, count), 3, true_links(nodes, least)
        rows = _find_links(nodes, centres, shards, least)
        while recall(truth, totals := _totals(rows)) < LEAST_RECALL:
            shards *= 2
            if shards**2 >= len(centres):                       # as many comparisons as between all vectors
                totals = _totals(rows := _compare_all(nodes, centres, least))
                break
            rows = _find_links(nodes, centres, shards, least)
        counts = nodes.select("vec_id", "copies").join(totals, "vec_id").select(
            "vec_id", (F.col("n") + F.col("copies") - 1).alias("n"))
        groups = connected_components(rows.where("vec_id <> root"), "vec_id", "root")
        found = counts.withColumnRenamed("vec_id", "node").join(groups, "node", "left").select(
            "node", F.coalesce("component", "node").alias("component"), "n")
    members = good.join(nodes.select("embedding", F.col("vec_id").alias("node")), "embedding").select("vec_id", "node").distinct()
    named = members.join(found, "node").select("vec_id", "component", "n")
    return vectors.select("vec_id").join(named, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"))
