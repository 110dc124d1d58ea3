"""Load one delivery of headerless text extracts into an existing vault.

The order of the steps keeps a failed run harmless. The source system is looked up and
every file is parsed before any table changes. Hubs are appended before the links and
satellites that refer to them. A table only gets rows whose key it lacks, so a run that
broke off can be repeated, and repeating a finished one adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.plans import vault as v
from brickyard.session import scratch_path
from brickyard.sources.catalog import table_row_counts
from brickyard.sources.extracts import extract_schema
from brickyard.sources.files import scan_delivery
from brickyard.streaming.vault_load import TABLE_KEYS, append_new

# File names of a delivery; other files in the folder are left alone.
DELIVERY_FILES = {"listings": "listings*.csv", "reviews": "reviews*.csv"}


def stage_delivery(spark: SparkSession, folder: str, files: dict[str, str] = DELIVERY_FILES) -> dict[str, DataFrame]:
    """Parse every file of a delivery once and keep the typed rows as Parquet."""
    staged = {}
    for name, glob in files.items():
        path = scratch_path(spark, "delivery", name)
        scan_delivery(spark, folder, glob, extract_schema(name)).write.parquet(path)
        staged[name] = spark.read.parquet(path)
    return staged


def load_delivery(spark: SparkSession, folder: str, database: str, source_name: str = v.SOURCE_NAME,
                  root: str | None = None) -> DataFrame:
    """Add a delivery's new hub keys, and its new observations of links and satellites as 'buffer' rows.

    Returns ``table_name``, ``rows_before`` and ``rows_added`` for all hubs, links and
    satellites. Labels that the dictionaries lack get the next free ids. A source system
    that is not registered, or a row that cannot be parsed, fails the run before any
    table changes.
    """
    source_id = v.source_id_of(v.reference(spark, database, "ref_source_systems"), source_name)
    staged = stage_delivery(spark, folder)
    listings, reviews = staged["listings"], staged["reviews"]
    tables = {name: f"{database}.{name}" for name in v.HUB_TABLES + v.LINK_TABLES + v.SAT_TABLES}
    before = {r.table_name: r.row_count for r in table_row_counts(spark, tables).collect()}
    v.number_labels(spark, listings, reviews, database, root or v.vault_root(spark, database))
    for name, rows in v.vault_tables(spark, listings, reviews, database, v.BUFFER, source_id).items():
        append_new(rows, tables[name], TABLE_KEYS[name])
    after = {r.table_name: r.row_count for r in table_row_counts(spark, tables).collect()}
    return spark.createDataFrame([(name, before[name], after[name] - before[name]) for name in tables],
                                 "table_name string, rows_before long, rows_added long")
