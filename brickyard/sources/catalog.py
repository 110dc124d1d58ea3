"""Catalog tables stored as Parquet folders under a shared root.

Plain Parquet has no transactions, and Spark refuses to overwrite a folder it is
reading. Tables are therefore replaced by writing the new content to a fresh version
folder and then pointing the catalog entry at it (``ALTER TABLE ... SET LOCATION``), or,
where partitions change too, by pointing a view at a new entry. Rows are appended as a
partition that one catalog change shows. Readers see either the old or the new table,
never a half-written one, and a failed write leaves the table as it was. Old folders are
left for the storage's own retention policy.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def _ddl_columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def publish_table(spark: SparkSession, df: DataFrame, table: str, root: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new content of ``table`` and switch the table to it.

    ``table`` is ``db.name``; the data goes to ``<root>/<name>/<version>``. Columns keep
    the DataFrame's names and types. ``partition_by`` lays the files out by copies of those
    columns, named ``by_<column>``; the columns themselves stay in the files. A null has a
    partition of its own, apart from empty text. A partitioned table is a view over one of
    two catalog entries, which take turns. Returns the version folder.
    """
    name = table.split(".")[-1]
    location = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    if not partition_by:
        df.write.mode("errorifexists").parquet(location)
        if table_exists(spark, table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            spark.sql(f"CREATE TABLE {table} ({_ddl_columns(df)}) USING parquet LOCATION '{location}'")
        spark.catalog.refreshTable(table)
        return location
    keys = [f"by_{c}" for c in partition_by]
    laid_out = df.withColumns({k: _folder_value(df, c) for k, c in zip(keys, partition_by)})
    # Rebalancing splits a large partition over several tasks by its size.
    laid_out.hint("rebalance", *keys).write.mode("errorifexists").partitionBy(*keys).parquet(location)
    entry = f"{table}_{1 - _shown_entry(spark, table)}"
    # The entry that no reader sees: its data stays, as the table does not own its folder.
    spark.sql(f"DROP TABLE IF EXISTS {entry}")
    spark.sql(f"CREATE TABLE {entry} ({_ddl_columns(laid_out)}) USING parquet "
              f"PARTITIONED BY ({', '.join(keys)}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(entry)
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('shown_entry' = '{entry[-1]}') AS SELECT * FROM {entry}")
    return location


def _folder_value(df: DataFrame, column: str) -> Column:
    """The value that names a row's partition folder: text of nothing but ``=`` gets one more.

    Spark puts empty text where nulls are.
    """
    if df.schema[column].dataType != StringType():
        return F.col(column)
    return F.when(F.col(column).rlike("^=*$"), F.concat(F.lit("="), column)).otherwise(F.col(column))


def _shown_entry(spark: SparkSession, view: str) -> int:
    if not table_exists(spark, view):
        return 1
    return int(spark.sql(f"SHOW TBLPROPERTIES {view}").where("key = 'shown_entry'").first().value)


def ensure_table(spark: SparkSession, table: str, schema_ddl: str, root: str) -> None:
    """Create an empty Parquet table with the declared columns if it does not exist."""
    if table_exists(spark, table):
        return
    name = table.split(".")[-1]
    location = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} ({schema_ddl}) USING parquet LOCATION '{location}'")


def create_partitioned_table(spark: SparkSession, table: str, schema: StructType, part: str, root: str) -> None:
    """Create an empty Parquet table whose text partitions :func:`add_partition` fills."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = f"{root.rstrip('/')}/{table.split('.')[-1]}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} ({columns}, `{part}` string) USING parquet PARTITIONED BY ({part}) "
              f"LOCATION '{location}'")


def add_partition(spark: SparkSession, table: str, part: str, value: str, location: str) -> None:
    """Let the partition ``value`` of ``table`` show the files in ``location``, instead of its old ones if it had any.

    The old files stay where they are.
    """
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({part}='{value}') LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} PARTITION ({part}='{value}') SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def append_partition(df: DataFrame, table: str, part: str, value: str, root: str) -> None:
    """Write ``df`` to a folder of its own and show it as the partition ``value`` of ``table``.

    A write that breaks off shows nothing. Appending the same ``value`` again replaces its rows.
    """
    location = f"{root.rstrip('/')}/{table.split('.')[-1]}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    add_partition(df.sparkSession, table, part, value, location)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    df.select(*target_cols).write.mode("append").insertInto(table)


def table_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` for each ``label -> catalog table`` pair."""
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "row_count")
             for label, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)
