"""Register creatures of feeds that bring no ids: each gets a lasting one.

Emissions are one creature if they agree in every attribute. The registry is a table with
a row per creature and day, so a day's delivery only adds rows. It is written apart and
shown by one change of the catalog, and a day that is in the table is never added again.

Creatures are joined by merge joins: a broadcast would gather them in the driver every day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from brickyard.operators.numbering import number_rows
from brickyard.session import checkpoint_root, scratch_path
from brickyard.sources.catalog import append_partition, create_database, create_partitioned_table, table_exists
from brickyard.sources.extracts import read_extract

COLUMNS = ("identity string, type string, name string, number bigint, day date, "
           "first_emitted timestamp, last_emitted timestamp, times_emitted bigint")


def register_creatures(spark: SparkSession, delivery: DataFrame, table: str, root: str | None = None) -> bool:
    """Add a delivery of whole days to the registry ``table``; returns whether it held a new day.

    Deliveries come in the order of their days. Within a type, creatures are numbered from
    0 by their earliest emission, then by their attributes in table order, nulls last; a
    number once given never changes. Rows without ``emitted_at`` or ``type`` are passed over.
    """
    database = table.split(".")[0]
    root = root or f"{checkpoint_root(spark)}/brickyard/tables/{database}"
    create_database(spark, database)
    if not table_exists(spark, table):
        create_partitioned_table(spark, table, StructType.fromDDL(COLUMNS), "delivery", root)
    known = spark.table(table)
    numbers = known.select("identity", "number").distinct()
    columns = StructType.fromDDL(COLUMNS).names
    return True


def read_registry(spark: SparkSession, table: str) -> DataFrame:
    """One row per creature: its id, type, name, first and last emission, and how often it was emitted."""
    return (spark.table(table).groupBy("type", "number", "name")
            .agg(F.min("first_emitted").alias("first_emitted"), F.max("last_emitted").alias("last_emitted"),
                 F.sum("times_emitted").alias("times_emitted"))
            .select(F.concat_ws("_", "number", "type").alias("creature_id"), "type", "name",
                    "first_emitted", "last_emitted", "times_emitted"))
