"""Prepare a corpus for training: drop toxic and repeated text, mix the sources, tokenize.

Every stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet
and read again as the next stage's ``docs``, so a lost executor costs one stage at most.

All stages but the last return the columns of ``docs`` with their values, whatever their
names; only ``text`` and its length ``n_chars`` change. Null and empty texts pass the
filters and have no tokens in the end. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from brickyard.llm import bpe, jaccard_join, mixing, substring_dedup, toxicity
from brickyard.llm.columns import keep_columns
from brickyard.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score 0.5 or more for toxicity."""
    scorer = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_columns(docs, lambda rows: toxicity.score_texts(rows, scorer).where("toxicity < 0.5"), used=("text",))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its shingles of five words."""
    return jaccard_join.keep_one_of_each(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that stand in several places."""
    kept = keep_columns(docs, lambda rows: substring_dedup.remove_repeats(rows, window=35), used=("doc_id", "text"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixing.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to token ids, with a small cache, as the workers also served other stages."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.read_ranks(), cached=80_000)
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
