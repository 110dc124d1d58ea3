"""Every review beside its reviewer, listing and host as the vault knew them on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from brickyard.operators.as_of import look_up_as_of
from brickyard.plans import vault
from brickyard.session import checkpoint_root

TABLES = ["ref_listing_locations", "ref_countries", "hub_hosts", "hub_listings", "hub_reviews", "hub_users",
          "link_host_listing", "link_review_listing", "link_review_user", "sat_hosts", "sat_listings", "sat_users", "sat_reviews"]


def reviews_in_context(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per review, with everything as of midnight of the review's day.

    ``tables`` holds the vault tables by name. A key that the vault did not know yet shows
    its earliest row; ``was_known`` tells whether the listing was described by then. A
    listing known only from reviews has NULL in its own and its host's columns.
    """
    def keys(table: str, as_name: str) -> DataFrame:
        hub = vault.HUBS[table]
        return tables[table].select(hub.sk, F.col(hub.key).cast("bigint").alias(as_name))

    def linked(table: str, sk: str) -> DataFrame:
        newest = F.max(F.struct(vault.VALID_FROM, sk)).alias("newest")
        return tables[table].groupBy("sk_review").agg(newest).select("sk_review", f"newest.{sk}")

    newest = F.max(F.struct(vault.VALID_FROM, "review_date")).alias("newest")
    # Listings, people and the result all start from these rows, so they are put together once.
    checkpoint_root(tables["sat_reviews"].sparkSession)
    reviews = (tables["sat_reviews"].groupBy("sk_review").agg(newest)
               .select("sk_review", "newest.review_date", F.col("newest.review_date").cast("timestamp").alias("seen_at"))
               .join(linked("link_review_listing", "sk_listing"), "sk_review", "left")
               .join(linked("link_review_user", "sk_user"), "sk_review", "left")
               .join(keys("hub_reviews", "review_id"), "sk_review").drop("sk_review").checkpoint())

    def as_of(rows: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
        return look_up_as_of(rows, tables[table], key, "seen_at", vault.VALID_FROM, columns)

    # What a listing and its host were on a day is the same for all reviews of that day.
    days = reviews.select("sk_listing", "seen_at").distinct()
    hosted = as_of(days, "link_host_listing", "sk_listing", ["sk_host"]).drop("was_known")
    # A host can have many listings on a day.
    hosts = as_of(hosted.select("sk_host", "seen_at").distinct(), "sat_hosts", "sk_host", ["host_name"]).drop("was_known")
    listings = (as_of(hosted, "sat_listings", "sk_listing", ["name", "location_id"]).withColumnRenamed("was_known", "listing_known")
                .join(hosts, ["sk_host", "seen_at"], "left")
                .join(tables["ref_listing_locations"].withColumnRenamed("id", "location_id"), "location_id", "left")
                .join(keys("hub_hosts", "host_id"), "sk_host", "left")
                .join(keys("hub_listings", "listing_id"), "sk_listing"))
    people = (as_of(reviews.select("sk_user", "seen_at").distinct(), "sat_users", "sk_user", ["user_name", "country_id"])
              .join(tables["ref_countries"].withColumnRenamed("id", "country_id"), "country_id", "left")
              .join(keys("hub_users", "user_id"), "sk_user"))
    return (reviews.join(listings, ["sk_listing", "seen_at"], "left").join(people, ["sk_user", "seen_at"], "left")
            .select("review_id", "review_date", "user_id", "user_name", "country", "listing_id",
                    F.col("name").alias("listing_name"), "location_name", "host_id", "host_name",
                    F.coalesce("listing_known", F.lit(False)).alias("was_known")))


def reviews_in_context_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the vault from the extracts, then read the reviews back from its tables."""
    database = vault.load_for_reading(spark, base_dir)
    return reviews_in_context({n: spark.table(f"{database}.{n}") for n in TABLES})


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_as_of(table: str, key: str, value: str) -> str:
    """The value of the latest row by the review's day, else of the earliest."""
    return f"""coalesce(
    (SELECT arg_max(v, valid_from) FROM (SELECT {{{value}}} AS v, valid_from FROM {table} WHERE {table}.{key} = r.{key} AND valid_from <= r.seen_at)),
    (SELECT arg_min(v, valid_from) FROM (SELECT {{{value}}} AS v, valid_from FROM {table} WHERE {table}.{key} = r.{key})))"""


REVIEWS_IN_CONTEXT_SQL = f"""WITH
places AS ({vault.REF_LISTING_LOCATIONS_SQL}), countries AS ({vault.REF_COUNTRIES_SQL}),
people AS (
  SELECT user_id, CAST(review_date AS TIMESTAMP) AS valid_from, user_name, c.id AS country_id, c.country
  FROM reviews LEFT JOIN countries c ON user_country = c.country
  QUALIFY row_number() OVER (PARTITION BY user_id, review_date ORDER BY user_name NULLS LAST, coalesce(c.id, 0)) = 1),
homes AS (
  SELECT DISTINCT l.id AS listing_id, valid_as_of AS valid_from, name, p.location_name, host_id
  FROM listings l LEFT JOIN places p ON l.neighbourhood = p.location_name),
hosts AS (
  SELECT host_id, valid_as_of AS valid_from, host_name FROM listings l
  LEFT JOIN ({vault.REF_RESPONSE_TIMES_SQL}) t USING (host_response_time)
  QUALIFY row_number() OVER (PARTITION BY host_id, valid_as_of
                             ORDER BY host_url NULLS LAST, host_name NULLS LAST, coalesce(t.id, 0)) = 1),
r AS (SELECT DISTINCT id AS review_id, review_date, CAST(review_date AS TIMESTAMP) AS seen_at, user_id, listing_id FROM reviews),
seen AS (
  SELECT r.*, {_sql_as_of('people', 'user_id', "'n': user_name, 'c': country")} AS person,
         {_sql_as_of('homes', 'listing_id', "'n': name, 'l': location_name, 'h': host_id")} AS home,
         EXISTS (SELECT 1 FROM homes WHERE homes.listing_id = r.listing_id AND valid_from <= seen_at) AS was_known
  FROM r),
hosted AS (SELECT *, home.h AS host_id FROM seen)
SELECT review_id, review_date, user_id, person.n AS user_name, person.c AS country, listing_id, home.n AS listing_name,
       home.l AS location_name, host_id, {_sql_as_of('hosts', 'host_id', "'n': host_name")}.n AS host_name, was_known
FROM hosted r"""
