"""Count documents and words per licence notice and source."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Phrases that a licence inventory looks for, with their labels.
PHRASES = {
    "Apache License, Version 2.0": "Apache-2.0",
    "Apache License, Version 1.1": "Apache-1.1",
    "MIT License": "MIT",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "GNU General Public License, version 2": "GPL-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "GNU Lesser General Public License, version 3": "LGPL-3.0",
    "All rights reserved": "reserved",
}
_WORD = "[^ \\t\\r\\n]+"


def _pattern(phrase: str) -> str:
    """Matches the phrase with any white space between its words and no letter or digit beside it."""
    words = "[ \\t\\r\\n]+".join(re.sub(r"([^A-Za-z0-9 ])", r"\\\1", word) for word in phrase.split())
    return f"(?i)(^|[^\\pL\\pN]){words}($|[^\\pL\\pN])"


def license_inventory(documents: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Documents and their words per ``source`` and notice; ``phrases`` maps phrases to labels.

    A document counts once under each notice that its whole text bears, and under ``none``
    without any. ASCII case does not count. Null and empty texts have no words. Null is a
    source of its own.
    """
    text = F.col("text")
    borne: list[Column] = [F.when(text.rlike(_pattern(phrase)), F.lit(label)) for phrase, label in (phrases or PHRASES).items()]
    labels = F.array_distinct(F.array_compact(F.array(*borne)))
    return (documents.select("source", labels.alias("labels"), F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).alias("words"))
            .select("source", F.explode(F.when(F.size("labels") > 0, F.col("labels")).otherwise(F.array(F.lit("none")))).alias("notice"), "words")
            .groupBy("source", "notice").agg(F.count(F.lit(1)).alias("document_count"), F.sum("words").alias("word_count")))


def license_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in the documents table, per source."""
    return license_inventory(spark.read.parquet(f"{base_dir}/documents.parquet"))


_LABELS = ", ".join(f"CASE WHEN regexp_matches(text, '{_pattern(phrase)}') THEN '{label}' END" for phrase, label in PHRASES.items())
LICENSE_INVENTORY_SQL = f"""
WITH d AS (SELECT source, coalesce(len(regexp_extract_all(text, '{_WORD}')), 0) AS words,
                  list_filter([{_LABELS}], lambda x: x IS NOT NULL) AS labels FROM documents)
SELECT source, notice, count(*) AS document_count, CAST(sum(words) AS BIGINT) AS word_count
FROM (SELECT source, words, unnest(CASE WHEN len(labels) > 0 THEN labels ELSE ['none'] END) AS notice FROM d)
GROUP BY source, notice"""
