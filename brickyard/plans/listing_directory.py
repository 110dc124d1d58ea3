"""The lodging vault read back as a business table: one row per listing as known on a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from brickyard.plans import vault

DEFAULT_DAY = dt.datetime(2023, 10, 1)


def listing_directory(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Name, location, host and reviews of every listing, from vault rows valid from ``as_of`` or before.

    ``tables`` holds the vault tables by name. A host's name comes from the latest row
    about that host, whichever listing delivered it. Listings known only from reviews
    have NULL attributes; listings without reviews count 0.
    """
    def known(table: str) -> DataFrame:
        return tables[table].filter(F.col(vault.VALID_FROM) <= F.lit(as_of))

    def latest(table: str, key: str, columns: list[str]) -> DataFrame:
        newest = F.max(F.struct(vault.VALID_FROM, *columns)).alias("newest")
        return known(table).groupBy(key).agg(newest).select(key, *[f"newest.{c}" for c in columns])

    def keys(table: str, as_name: str) -> DataFrame:
        hub = vault.HUBS[table]
        return tables[table].select(hub.sk, F.col(hub.key).cast("bigint").alias(as_name))

    locations = tables["ref_listing_locations"].withColumnRenamed("id", "location_id")
    times = tables["ref_response_times"].withColumnRenamed("id", "response_time_id")
    hosts = (latest("sat_hosts", "sk_host", ["host_name", "response_time_id"])
             .join(times, "response_time_id", "left").select("sk_host", "host_name", "host_response_time"))
    hosted = (latest("link_host_listing", "sk_listing", ["sk_host"]).join(keys("hub_hosts", "host_id"), "sk_host")
              .join(hosts, "sk_host", "left").drop("sk_host"))
    described = (latest("sat_listings", "sk_listing", ["name", "location_id"])
                 .join(locations, "location_id", "left").select("sk_listing", "name", "location_name"))
    reviewed = (known("link_review_listing").select("sk_review", "sk_listing", vault.VALID_FROM)
                .join(known("link_review_user").select("sk_review", "sk_user"), "sk_review", "left")
                .groupBy("sk_listing").agg(
                    F.count_distinct("sk_review").alias("review_count"),
                    F.count_distinct("sk_user").alias("reviewer_count"),
                    F.max(vault.VALID_FROM).cast("date").alias("last_review_date")))
    return (described.join(hosted, "sk_listing", "full").join(reviewed, "sk_listing", "full")
            .join(keys("hub_listings", "listing_id"), "sk_listing")
            .select("listing_id", "name", "location_name", "host_id", "host_name", "host_response_time",
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
                    F.coalesce("reviewer_count", F.lit(0)).cast("bigint").alias("reviewer_count"), "last_review_date"))


def listing_directory_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_DAY) -> DataFrame:
    """Load the vault from the extracts, then read the directory from its tables."""
    database = vault.load_for_reading(spark, base_dir)
    names = ["ref_listing_locations", "ref_response_times", "hub_hosts", "hub_listings", "link_host_listing",
             "link_review_listing", "link_review_user", "sat_hosts", "sat_listings"]
    return listing_directory({n: spark.table(f"{database}.{n}") for n in names}, as_of)
