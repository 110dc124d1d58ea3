"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector stores its angles to a few reference directions. By the triangle inequality
they confine its angle to any anchor, and with both lengths its score. Rows are sorted by
nearest direction and angle, so a window of neighbouring rows is confined to a narrow
range too. An anchor skips every window that cannot hold a score it still looks for; the
others are scored exactly, in whole numbers.

Anchors are taken some thousands at a time and broadcast, and the rows stream past them,
so the table is not shuffled again for them.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from brickyard.llm.vectors import is_complete, matrix, usual_length
from brickyard.session import checkpoint_root

DIRECTIONS, SAMPLE = 32, 2000
WINDOW = 256
ANCHORS_AT_ONCE, ANCHORS_IN_BLOCK = 20_000, 1024
_HELD_PAIRS = 1 << 20
_ANGLE_SLACK = 2e-6            # angles are stored in single precision


@dataclass
class Rows:
    """Rows with their whole-number vectors, lengths, and angles to the directions."""

    ids: np.ndarray
    labels: np.ndarray
    whole: np.ndarray
    length: np.ndarray
    angles: np.ndarray

    def part(self, rows: np.ndarray | slice) -> Rows:
        return Rows(self.ids[rows], self.labels[rows], self.whole[rows], self.length[rows], self.angles[rows])


def _whole(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    return np.floor(scale * matrix(vectors).astype(np.float64))


def _read(table: pa.Table | pa.RecordBatch, scale: int) -> Rows:
    whole = _whole(table["embedding"], scale)
    return Rows(table["vec_id"].to_numpy(), table["label"].to_numpy(), whole, np.linalg.norm(whole, axis=1), matrix(table["angles"]))


def _choose_directions(whole: np.ndarray) -> np.ndarray:
    """Unit vectors among the rows, each as far as possible from those before."""
    unit = whole / np.maximum(np.linalg.norm(whole, axis=1), 1e-300)[:, None]
    unit = unit[np.abs(unit).max(axis=1) > 0]
    if not len(unit):
        return np.eye(1, whole.shape[1])
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < DIRECTIONS and nearest.min() < 0.999:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def score_bounds(anchors: Rows, window: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor the lowest and highest score that any row of the window can have."""
    least, most = window.angles.min(axis=0).astype(np.float64), window.angles.max(axis=0).astype(np.float64)
    at = anchors.angles.astype(np.float64)
    near = np.maximum(at - most, least - at).max(axis=1) - _ANGLE_SLACK
    far = np.minimum(at + most, 2 * math.pi - at - least).min(axis=1) + _ANGLE_SLACK
    highest, lowest = np.cos(np.clip(near, 0, math.pi)), np.cos(np.clip(far, 0, math.pi))
    short, long = anchors.length * window.length.min(), anchors.length * window.length.max()
    slack = 1e-9 * long + 1e-6
    return (np.where(lowest > 0, short, long) * lowest - slack, np.where(highest > 0, long, short) * highest + slack)


def _scores(anchors: Rows, window: Rows) -> np.ndarray:
    """Exact whole-number scores."""
    largest = anchors.length.max() * window.length.max()
    if largest < 2**52:                       # floating-point sums of such numbers are exact
        return (anchors.whole @ window.whole.T).astype(np.int64)
    if largest < 2**62:
        return anchors.whole.astype(np.int64) @ window.whole.T.astype(np.int64)
    raise OverflowError("scores need more than 64 bits; choose a smaller scale")


class Search:
    """Looks for the first ``k`` rows of each demand: by falling score, then by id.

    A demand names an anchor, whether rows share its label, and a range of scores.
    """

    def __init__(self, anchors: Rows, of: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.anchors, self.of, self.high, self.same, self.k = anchors, of, high, same, k
        self.reach = low.copy()               # the score that a row must have to matter
        self.held: list[np.ndarray] = []

    def add(self, rows: Rows) -> None:
        for begin in range(0, len(rows.ids), WINDOW):
            window = rows.part(slice(begin, begin + WINDOW))
            lowest, highest = score_bounds(self.anchors, window)
            for demands in np.array_split(np.arange(len(self.of)), max(1, -(-len(self.of) // ANCHORS_IN_BLOCK))):
                of = self.of[demands]
                open_ = demands[(highest[of] >= self.reach[demands]) & (lowest[of] <= self.high[demands])]
                if len(open_):
                    self._score(open_, window)
            if sum(h.shape[1] for h in self.held) > _HELD_PAIRS:
                self.settle()
        self.settle()

    def _score(self, demands: np.ndarray, window: Rows) -> None:
        used, of = np.unique(self.of[demands], return_inverse=True)
        anchors = self.anchors.part(used)
        fits = (anchors.labels[:, None] == window.labels) == self.same
        fits &= anchors.ids[:, None] != window.ids
        score = _scores(anchors, window)[of]
        hit, row = np.nonzero(fits[of] & (score >= self.reach[demands, None]) & (score <= self.high[demands, None]))
        self.held.append(np.stack([demands[hit], score[hit, row], window.ids[row]]))

    def settle(self) -> np.ndarray:
        """Keep the best ``k`` rows per demand; returns demands, scores and ids."""
        found = np.concatenate(self.held, axis=1) if self.held else np.empty((3, 0), dtype=np.int64)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, place == self.k - 1]
        self.reach[last[0]] = np.maximum(self.reach[last[0]], last[1])
        found = found[:, place < self.k]
        self.held = [found]
        return found


def _search_table(stored: DataFrame, search: Search, names: dict[str, np.ndarray], scale: int) -> DataFrame:
    """Run a search over the whole table; ``names`` are columns that describe the demands."""
    shared = stored.sparkSession.sparkContext.broadcast((search, names, scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, names, scale = shared.value
        search = Search(search.anchors, search.of, search.reach, search.high, search.same, search.k)
        for batch in batches:
            if batch.num_rows:
                search.add(_read(batch, scale))
        demand, score, ids = search.settle()
        if len(demand):
            yield pa.RecordBatch.from_arrays([*[pa.array(v[demand]) for v in names.values()], pa.array(score), pa.array(ids)],
                                             names=[*names, "score", "found_id"])

    schema = T.StructType([T.StructField(c, T.LongType()) for c in [*names, "score", "found_id"]])
    ranked = F.row_number().over(Window.partitionBy(*names).orderBy(F.desc("score"), "found_id"))
    return stored.mapInArrow(run, schema).withColumn("place", ranked).where(F.col("place") <= search.k)


def _with_angles(vectors: DataFrame, scale: int, directions: np.ndarray) -> DataFrame:
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def angles(rows: pa.Array) -> pa.Array:
        whole = _whole(rows, scale)
        cosine = whole @ directions.T / np.maximum(np.linalg.norm(whole, axis=1), 1e-300)[:, None]
        at = np.arccos(np.clip(cosine, -1, 1)).astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * at.shape[1]), pa.array(at.ravel()))

    return vectors.withColumn("angles", angles("embedding"))


def _ordered(vectors: DataFrame) -> DataFrame:
    """The rows sorted by nearest direction and angle, and dealt out evenly in that order."""
    nearest = F.array_min("angles")
    # The id spreads copies of one vector over several tasks.
    order = [F.array_position("angles", nearest), nearest, F.col("vec_id")]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor's best positives, the best rows of another label that score close to them.

    Both tables have ``vec_id``, ``embedding`` and a whole-number ``label``; other columns
    are ignored. A score is the inner product of the vectors, each component taken as
    ``floor(scale * component)``. Higher scores come first, ties by smaller id. Positives
    are an anchor's first ``positives`` other rows of its label. A negative's score is
    ``least`` to ``most`` percent of the positive's. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``, at most ``negatives`` rows per positive.

    Rows with a null id or label take no part, nor vectors that are null, hold a null or
    non-finite component or have another length than most. Repeated rows count each, but a
    row is never compared with its own id, and a repeated anchor id is answered once, for
    its smallest row. Directions come from the ``SAMPLE`` rows with the lowest hash; they
    affect the speed alone.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    known = lambda table: table.select(*columns).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_complete(F.col("embedding")))
    dims, _ = usual_length(known(vectors))
    rows = known(vectors).where(F.size("embedding") == dims)
    asked = (known(anchors).where(F.size("embedding") == dims).groupBy("vec_id")
             .agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sample.num_rows:
        return spark.createDataFrame([], schema)
    directions = _choose_directions(_whole(sample["embedding"], scale))
    stored = _ordered(_with_angles(rows, scale, directions))
    asked = _with_angles(asked, scale, directions).checkpoint()
    sampled = _read(_with_angles(spark.createDataFrame(sample), scale, directions).toArrow(), scale)

    found = []
    parts = max(1, math.ceil(asked.count() / ANCHORS_AT_ONCE))
    for part in range(parts):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)) == part).toArrow()
        if not chosen.num_rows:
            continue
        own = _read(chosen, scale)
        # Rows of the sample are rows of the table, so a score that k of them reach is safe to ask for.
        limit = np.full(len(own.ids), 2**62)
        search = Search(own, np.arange(len(own.ids)), -limit, limit, True, positives)
        search.add(sampled)
        best = _search_table(stored, search, {"anchor": np.arange(len(own.ids))}, scale).toArrow()
        of, score, ids = (best[c].to_numpy() for c in ("anchor", "score", "found_id"))
        search = Search(own, of, -(-least * score // 100), most * score // 100, False, negatives)
        search.add(sampled)
        names = {"anchor_id": own.ids[of], "positive_id": ids, "positive_score": score}
        found.append(_search_table(stored, search, names, scale).checkpoint())
    if not found:
        return spark.createDataFrame([], schema)
    return functools.reduce(DataFrame.union, found).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
