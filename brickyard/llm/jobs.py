"""Jobs that apply the corpus operators to the tables under one folder.

Each job reads whole tables and returns a compact report: ids, counts and digests of
the operator's real output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from brickyard.llm import (
    bpe, embedding_dedup, jaccard_join, license_scan, mixing, nearest, substring_dedup, toxicity)


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed per document because their 35-word window repeats in the corpus."""
    kept = substring_dedup.remove_repeats(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score per document, learned without the fifth of the ids that is held out."""
    documents = _read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = toxicity.train(documents, _read(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(documents, scorer)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents that share 85% of their shingles of four words."""
    return jaccard_join.similar_documents(_read(spark, base_dir, "documents"), width=4, percent=85)


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_read(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _read(spark, base_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def token_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts per document, with digests of the ids and of the bytes decoded from them."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode_texts(_read(spark, base_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings that link at a cosine of 0.9."""
    return embedding_dedup.near_duplicates(_read(spark, base_dir, "embeddings"), least=0.9)


def licenses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices and whole licences per document, with coverage and character ranges."""
    templates = license_scan.NOTICES | {f"{name} (text)": texts for name, texts in license_scan.read_license_texts().items()}
    return license_scan.scan_licenses(_read(spark, base_dir, "documents").select("doc_id", "text"), templates).drop("text")
