"""Add text deliveries of ratings to the ratings table, and show which yearly averages they moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brickyard.plans.warehouse import curate_ratings
from brickyard.session import checkpoint_root
from brickyard.sources.catalog import append_partition, create_database, create_partitioned_table
from brickyard.sources.extracts import extract_schema
from brickyard.sources.files import scan_delivery

PART = "delivery"


def start_ratings(spark: SparkSession, ratings: DataFrame, table: str, root: str | None = None) -> None:
    """Create ``table`` with the extract ``ratings`` as its first content."""
    database = table.split(".")[0]
    create_database(spark, database)
    curated = curate_ratings(ratings)
    root = root or f"{checkpoint_root(spark)}/brickyard/tables/{database}"
    create_partitioned_table(spark, table, curated.schema, PART, root)
    append_partition(curated, table, PART, "first", root)


def stage_ratings(spark: SparkSession, folder: str, glob: str = "ratings*") -> DataFrame:
    """The delivered lines as text columns, in the order of the ratings extract."""
    columns = extract_schema("ratings").names
    return scan_delivery(spark, folder, glob, StructType([StructField(c, StringType()) for c in columns]))


def delivery_name(staged: DataFrame) -> str:
    """A name that depends on the rows alone, however they are ordered and cut into files."""
    found = staged.agg(F.count(F.lit(1)).alias("n"),
                       *[F.sum(F.xxhash64(F.lit(seed), *[part for c in staged.columns for part in (F.col(c).isNull(), F.col(c))])
                               .cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]).first()
    return "_".join(str(value or 0).replace("-", "m") for value in found)


def load_ratings(spark: SparkSession, folder: str, table: str, root: str | None = None) -> DataFrame:
    """Append a delivery to ``table``; per movie and year that it names, the average before and after.

    Each delivered row counts, repeated rows as often as delivered. Unreadable times give a
    null year, and values that are no numbers fail the load before anything is added. A
    delivery with the same rows as an earlier one is recognised: it adds nothing and
    reports what the first load did.
    """
    root = root or f"{checkpoint_root(spark)}/brickyard/tables/{table.split('.')[0]}"
    staged = stage_ratings(spark, folder)
    name = delivery_name(staged)
    loaded = {row.partition for row in spark.sql(f"SHOW PARTITIONS {table} PARTITION ({PART} = '{name}')").collect()}
    if not loaded:
        typed = staged.select(*[F.col(f.name).cast(f.dataType) for f in extract_schema("ratings")])
        append_partition(curate_ratings(typed), table, PART, name, root)
    # Deliveries after this one do not change what it moved.
    new = F.col(PART) == name
    return (spark.table(table).groupBy("movie_id", F.year("created_at").alias("year"))
            .agg(F.count_if(new).alias("rows_added"), F.avg(F.when(~new, F.col("rating"))).alias("old_avg"),
                 F.avg("rating").alias("new_avg"))
            .where("rows_added > 0"))
