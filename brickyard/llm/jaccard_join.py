"""Link documents whose word shingles overlap, and name each document's class.

1. Equal shingle sets collapse to one, so copies cost one row each from here on.
2. Sets that share a band of minimum hashes are candidates. Bands of three are so many
   that a pair at the threshold misses all of them with a chance below one in a billion,
   while sets that merely share a passage rarely meet.
3. Each connected group of candidates is joined exactly with a signature tree (see
   :mod:`brickyard.llm.signature_tree`). A group too large for one task is dealt into
   blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from brickyard.llm.components import connected_components
from brickyard.llm.signature_tree import link_similar
from brickyard.llm.words import mix, slices, split_words
from brickyard.session import checkpoint_root

BAND = 3
MISSED = 1e-9
BLOCK_SHINGLES = 400_000


def _shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    word, n = words.hashes(), len(words.start)
    whole = word.copy()
    for k in range(1, width):
        whole[:n - k] = mix(whole[:n - k] * np.uint64(31) + word[k:] + np.uint64(k))
    out = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if 0 < end - begin < width:
            short = np.uint64(end - begin)
            for w in word[begin:end]:
                short = mix(np.array([short * np.uint64(37) ^ w]))[0]
            out.append(np.array([short]))
        else:
            out.append(np.unique(whole[begin:max(begin, end - width + 1)]))
    return out


def _sketch_rows(width: int, n_bands: int):
    """Per text its set's size, a 64-bit digest of the set, and its band keys."""
    factors = np.random.default_rng(11).integers(0, 2**63, n_bands * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for piece in slices(batch, "text"):
                    yield sketch(piece)

    def sketch(piece: pa.RecordBatch) -> pa.RecordBatch:
        sets = _shingles(piece["text"], width)
        size = np.array([len(s) for s in sets])
        full = np.flatnonzero(size)
        digest, bands = np.zeros(len(sets), np.uint64), np.zeros((len(full), n_bands), np.uint64)
        if len(full):
            flat, at = np.concatenate(sets), np.append(0, np.cumsum(size[full])[:-1])
            digest[full] = mix(np.add.reduceat(mix(flat), at) + size[full].astype(np.uint64))
            for k, factor in enumerate(factors):
                lowest = np.minimum.reduceat(flat * factor, at)
                bands[:, k // BAND] = mix(bands[:, k // BAND] ^ lowest) + np.uint64(k)
        offsets = np.append(0, np.cumsum(np.where(size > 0, n_bands, 0))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [piece["doc_id"], piece["row_key"], pa.array(size.astype(np.int64)),
             pa.array(digest.view(np.int64), mask=size == 0),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
            names=["doc_id", "row_key", "n_shingles", "set_id", "bands"])
    return run


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``(set_id, candidates)``: connected groups of sets that share a band."""
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
            .where("hub < last").drop("last"))
    links = banded.join(hubs, "band").where("set_id <> hub").select("set_id", "hub")
    return connected_components(links, "set_id", "hub").toDF("set_id", "candidates")


def _join_block_pair(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["set_id"].to_numpy()
        _, once = np.unique(ids, return_index=True)
        texts = group["text"].combine_chunks()
        with np.errstate(over="ignore"):
            sets = [s for k in range(0, len(once), 256)
                    for s in _shingles(texts.take(pa.array(once[k:k + 256])), width)]
        root = link_similar(sets, percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[once[linked]], "b": ids[once[root[linked]]]})
    return run


def _links(documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all similar sets, though not every similar pair."""
    groups = _candidate_groups(sets)
    members = groups.join(sets.select("set_id", "row_key", "n_shingles"), "set_id")
    weight = (members.groupBy("candidates").agg(F.sum("n_shingles").alias("all"))
              .select("candidates", F.ceil(F.col("all") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set_id", F.lit("block")), F.col("blocks")).cast("int")
    # Block pairs also compare inside each block, so a block meets itself only when alone.
    other = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1))
    dealt = (members.join(weight, "candidates").withColumn("own", own).withColumn("other", F.explode(other))
             .select("row_key", "set_id", "candidates", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return (documents.select("row_key", "text").join(dealt, "row_key").drop("row_key")
            .groupBy("candidates", "i", "j").applyInArrow(_join_block_pair(width, percent), "a long, b long"))


def _classify(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row its key, id, set size, class (null without words) and the class's smallest id."""
    apart = 1 - (percent / 100) ** BAND           # the chance that a pair at the threshold misses a band
    n_bands = math.ceil(math.log(MISSED) / math.log(apart)) if apart > 0 else 1
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    schema = T.StructType([keyed.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("row_key", "n_shingles", "set_id")],
                           T.StructField("bands", T.ArrayType(T.LongType()))])
    sketched = keyed.mapInArrow(_sketch_rows(width, n_bands), schema)
    checkpoint_root(documents.sparkSession)
    sketched = sketched.checkpoint()
    sets = (sketched.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_doc"), F.max("row_key").alias("row_key"),
                 F.max("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    found = connected_components(_links(keyed, sets, width, percent), "a", "b").toDF("set_id", "label")
    named = sets.select("set_id", "first_doc").join(found, "set_id")
    smallest = named.groupBy("label").agg(F.min("first_doc").alias("joined_doc"))
    classes = named.join(smallest, "label").select("set_id", "label", "joined_doc")
    copies = sets.select("set_id", "first_doc")
    return (sketched.drop("bands").join(copies, "set_id", "left").join(classes, "set_id", "left")
            .select("row_key", "doc_id", "n_shingles", F.coalesce("label", "set_id").alias("class_id"),
                    F.coalesce("joined_doc", "first_doc", "doc_id").alias("component_id")))


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by Jaccard similarity of their shingles of ``width`` words.

    Two documents link when 100 * |intersection| >= ``percent`` * |union|. Words are split
    at ASCII white space and A-Z are lower-cased. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct), and ``component_id``, the smallest ``doc_id``
    reachable by links, itself included. A text with fewer words than a shingle is one
    shingle. Null and empty texts have none and link with nothing. Repeated rows link.
    A null id stays null and never names a component with other ids. Other columns are
    ignored.
    """
    return _classify(documents, width, percent).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents that remain when each class of similar ones keeps its smallest id.

    Takes the rules of :func:`similar_documents` and returns all columns. Texts without
    words stay. Of rows with equal id and text one stays.
    """
    rows = _classify(documents, width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    chosen = (rows.where("class_id is not null").groupBy("class_id").agg(first).select("first.row_key")
              .union(rows.where("class_id is null").select("row_key")))
    key = F.xxhash64("doc_id", "text")
    return (documents.withColumn("__row_key", key).join(chosen.withColumnRenamed("row_key", "__row_key"), "__row_key", "left_semi")
            .dropDuplicates(["__row_key"]).drop("__row_key"))
