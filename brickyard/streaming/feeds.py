"""Creature feeds as streams: ingest files once, keep the de-duplicated table and report current.

Ingestion reads every feed folder as a file stream with the declared schema (only file
names matching the feed's pattern), unions the feeds and appends to a Parquet staging
folder through the file sink. The sink's commit log and the checkpoint's file log make
each file land exactly once across stops and restarts.

De-duplication is a streaming aggregation over the staging folder: the state store keeps
each uid's earliest row, without a watermark, so a row hours late is still compared with
all history. A micro-batch passes on only rows that are new or earlier than the one known.
They become one partition of the de-duplicated table, shown by a single catalog change; a
replayed micro-batch replaces its own partition.

The per-type report is recomputed from the de-duplicated table (about one row per distinct
creature, far smaller than the raw feed) and published as a new table version, so readers
always see a whole report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from brickyard.plans.creatures import DEDUP_COLUMNS, UID, creature_type_report, dedup_creatures, earliest_row
from brickyard.session import checkpoint_root
from brickyard.sources.catalog import (
    append_partition, create_database, create_partitioned_table, publish_table, table_exists)
from brickyard.sources.extracts import extract_schema


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None,
                     archive_dir: str | None = None) -> DataFrame:
    """A file stream over one feed folder with the declared creature schema.

    ``archive_dir`` moves consumed files there after their batch commits (best effort,
    as Spark's ``cleanSource`` is); by default source files are left in place and the
    checkpoint alone prevents reloading them.
    """
    reader = (spark.readStream.schema(extract_schema("creature_feed"))
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(folder)


def ingest_feeds(spark: SparkSession, feeds: dict[str, str], staging_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, archive_dir: str | None = None,
                 wait: bool = True) -> StreamingQuery:
    """Append all feeds' new files to the staging folder, then stop (``availableNow``).

    ``feeds`` maps each feed folder to its file-name pattern. Run it on a schedule, or
    pass a processing-time trigger by starting the returned stream yourself.
    """
    streams = [read_feed_stream(spark, folder, pattern, max_files_per_trigger, archive_dir)
               for folder, pattern in feeds.items()]
    merged = reduce(DataFrame.unionByName, streams)
    query = (merged.writeStream.format("parquet").option("path", staging_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """Every committed staging row, as a batch table."""
    return spark.read.schema(extract_schema("creature_feed")).parquet(staging_path)


def read_dedup(spark: SparkSession, table: str) -> DataFrame:
    """The de-duplicated creature table: the earliest row per uid, uid dropped."""
    return dedup_creatures(spark.table(table))


def earliest_so_far(staged: DataFrame) -> DataFrame:
    """Rows of a stream that are new for their uid or earlier than the one known.

    The state remembers which micro-batch brought a uid's earliest row; equal rows count
    for the first. For output mode ``update``.
    """
    # Within a stream this is the time of the micro-batch, the same if it is replayed.
    arrival = F.current_timestamp()
    best = staged.withColumn("arrival", arrival).groupBy(UID).agg(earliest_row("arrival").alias("best"))
    return best.where(F.col("best.arrival") == arrival).select(UID, *[f"best.{c}" for c in DEDUP_COLUMNS])


def dedup_stream(spark: SparkSession, staging_path: str, table: str, checkpoint: str,
                 report_table: str | None = None, root: str | None = None,
                 max_files_per_trigger: int | None = None,
                 wait: bool = True) -> StreamingQuery:
    """Keep the de-duplicated table (and optionally the report table) current.

    Processes everything staged so far and stops. The checkpoint keeps the staging files
    already read and the earliest row of every uid, so the next run continues from there;
    a table belongs to one checkpoint. Tables are stored under ``root``.
    """
    reader = spark.readStream.schema(extract_schema("creature_feed"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    news = earliest_so_far(reader.parquet(staging_path))
    database = table.split(".")[0]
    root = root or f"{checkpoint_root(spark)}/brickyard/tables/{database}"
    create_database(spark, database)
    if not table_exists(spark, table):
        create_partitioned_table(spark, table, news.schema, "batch", root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_partition(batch, table, "batch", str(batch_id), root)
        if report_table:
            refresh_report(spark, table, report_table, root)

    query = (news.writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def refresh_report(spark: SparkSession, dedup_table: str, table: str, root: str) -> str:
    """Recompute the per-type report from the de-duplicated table and publish it whole."""
    create_database(spark, table.split(".")[0])
    return publish_table(spark, creature_type_report(read_dedup(spark, dedup_table)), table, root)
