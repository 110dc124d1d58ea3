"""Data Vault over the lodging extracts: dictionaries, hubs, links and satellites.

One declaration per table drives four generic builders:

* a *dictionary* numbers the distinct clean labels of one column 1, 2, 3 ... in
  code-point order, with 'N/A' standing for missing values; a rerun numbers only labels
  it has not seen, above the current largest id, so existing ids never move;
* a *hub* holds one surrogate key per business key, ``sha256(key + tag + source_id)``;
* a *link* pairs two hub keys per observation time;
* a *satellite* holds a key's attributes per observation time, one row per
  ``(key, valid_from)`` (the smallest row, NULLs last, when observations disagree).

Every builder is a projection plus one aggregation on its own key, so each table costs
one scan of its extract and one shuffle; the dictionary lookups are equi-joins that
Spark turns into broadcasts when the dictionary's measured size allows.
Loads write a new version folder and switch the catalog table to it, hubs before links
and satellites.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from brickyard.functions import hash_key, is_clean_label
from brickyard.operators.numbering import number_rows
from brickyard.session import checkpoint_root
from brickyard.sources.catalog import create_database, publish_table, table_exists, table_row_counts
from brickyard.sources.extracts import read_extract

SOURCE_ID = 1
SOURCE_NAME = "lodging_extracts"
MISSING = "N/A"
PROCESSED, BUFFER = "processed", "buffer"
VALID_FROM, VALID_TO, LAYER = "valid_from", "valid_to", "layer"


# ---------------------------------------------------------------- dictionaries

@dataclass(frozen=True)
class Dictionary:
    table: str
    label: str          # the dictionary's label column
    extract: str        # where the labels come from
    column: str
    max_len: int
    commas: bool


DICTIONARIES = [
    Dictionary("ref_listing_locations", "location_name", "listings", "neighbourhood", 100, True),
    Dictionary("ref_response_times", "host_response_time", "listings", "host_response_time", 60, False),
    Dictionary("ref_property_types", "property_type", "listings", "property_type", 60, False),
    Dictionary("ref_countries", "country", "reviews", "user_country", 100, True),
]
DICTIONARY = {d.table: d for d in DICTIONARIES}


def dictionary_labels(values: DataFrame, d: Dictionary) -> DataFrame:
    """Distinct clean labels of ``d.column``, NULL read as 'N/A', 'N/A' always present."""
    spark = values.sparkSession
    labels = values.select(F.coalesce(F.col(d.column), F.lit(MISSING)).alias(d.label))
    labels = labels.unionByName(spark.range(1).select(F.lit(MISSING).alias(d.label)))
    return labels.distinct().filter(is_clean_label(d.label, d.max_len, d.commas))


def build_dictionary(values: DataFrame, d: Dictionary, existing: DataFrame | None = None) -> DataFrame:
    """``(id, label)`` rows; with ``existing``, its ids are kept and new labels numbered after them."""
    labels = dictionary_labels(values, d)
    if existing is None:
        return number_rows(labels, [d.label], "id").select(F.col("id").cast("int").alias("id"), d.label)
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = labels.join(existing.select(d.label), d.label, "left_anti")
    numbered = number_rows(new, [d.label], "id", start=top + 1).select(F.col("id").cast("int").alias("id"), d.label)
    return existing.select("id", d.label).unionByName(numbered)


def source_systems(spark: SparkSession, name: str = SOURCE_NAME) -> DataFrame:
    """The source registry: one row, id 1."""
    return spark.createDataFrame([(SOURCE_ID, name)], "id int, source_system_name string")


def source_id_of(registry: DataFrame, name: str) -> int:
    """The id under which ``name`` is registered; an error if it is not."""
    found = registry.where(F.col("source_system_name") == name).select("id").first()
    if found is None:
        raise ValueError(f"no source system is registered as {name!r}")
    return found.id


def lookup_id(df: DataFrame, column: str, dictionary: DataFrame, label: str, out: str) -> DataFrame:
    """Add ``out``, the dictionary id of ``column``; 0 when NULL or not in the dictionary."""
    ids = dictionary.select(F.col(label).alias("__label"), F.col("id").alias("__id"))
    joined = df.join(ids, F.col(column) == F.col("__label"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__id"), F.lit(0)).cast("int")).drop("__label", "__id")


# ---------------------------------------------------------------- hubs

@dataclass(frozen=True)
class Hub:
    table: str
    sk: str
    key: str
    tag: str


HUBS = {
    "hub_hosts": Hub("hub_hosts", "sk_host", "host_id", " host "),
    "hub_listings": Hub("hub_listings", "sk_listing", "listing_id", " listing "),
    "hub_reviews": Hub("hub_reviews", "sk_review", "review_id", " review "),
    "hub_users": Hub("hub_users", "sk_user", "user_id", " user "),
}


def surrogate(hub: Hub, key: Column | str, source_id: int = SOURCE_ID) -> Column:
    return hash_key(key, hub.tag, F.lit(source_id))


def hub_rows(hub: Hub, keys: DataFrame, source_id: int = SOURCE_ID) -> DataFrame:
    """One row per distinct non-NULL business key in the single column of ``keys``."""
    k = F.col(keys.columns[0])
    distinct = keys.select(k.cast("string").alias(hub.key)).filter(F.col(hub.key).isNotNull()).distinct()
    return distinct.select(surrogate(hub, hub.key, source_id).alias(hub.sk), hub.key,
                           F.lit(source_id).cast("int").alias("source_id"))


def hub_hosts(listings: DataFrame, source_id: int = SOURCE_ID) -> DataFrame:
    return hub_rows(HUBS["hub_hosts"], listings.select("host_id"), source_id)


def hub_listings(listings: DataFrame, reviews: DataFrame, source_id: int = SOURCE_ID) -> DataFrame:
    keys = listings.select(F.col("id").alias("k")).unionByName(reviews.select(F.col("listing_id").alias("k")))
    return hub_rows(HUBS["hub_listings"], keys, source_id)


def hub_reviews(reviews: DataFrame, source_id: int = SOURCE_ID) -> DataFrame:
    return hub_rows(HUBS["hub_reviews"], reviews.select("id"), source_id)


def hub_users(reviews: DataFrame, source_id: int = SOURCE_ID) -> DataFrame:
    return hub_rows(HUBS["hub_users"], reviews.select("user_id"), source_id)


# ---------------------------------------------------------------- links

def _midnight(c: str) -> Column:
    return F.col(c).cast("timestamp")


def link_rows(pairs: DataFrame, left: Hub, left_key: str, right: Hub, right_key: str,
              time: Column, layer: str = PROCESSED, source_id: int = SOURCE_ID) -> DataFrame:
    """One row per distinct ``(left key, right key, time)`` with both keys present."""
    distinct = (pairs.select(F.col(left_key).alias("__l"), F.col(right_key).alias("__r"), time.alias(VALID_FROM))
                .filter(F.col("__l").isNotNull() & F.col("__r").isNotNull()).distinct())
    one, other = surrogate(left, "__l", source_id), surrogate(right, "__r", source_id)
    return distinct.select(
        hash_key(one, " link ", other).alias("link_id"), one.alias(left.sk), other.alias(right.sk),
        VALID_FROM, F.lit(None).cast("timestamp").alias(VALID_TO), F.lit(layer).alias(LAYER))


def link_host_listing(listings: DataFrame, layer: str = PROCESSED, source_id: int = SOURCE_ID) -> DataFrame:
    return link_rows(listings, HUBS["hub_hosts"], "host_id", HUBS["hub_listings"], "id",
                     F.col("valid_as_of"), layer, source_id)


def link_review_listing(reviews: DataFrame, layer: str = PROCESSED, source_id: int = SOURCE_ID) -> DataFrame:
    return link_rows(reviews, HUBS["hub_reviews"], "id", HUBS["hub_listings"], "listing_id",
                     _midnight("review_date"), layer, source_id)


def link_review_user(reviews: DataFrame, layer: str = PROCESSED, source_id: int = SOURCE_ID) -> DataFrame:
    return link_rows(reviews, HUBS["hub_reviews"], "id", HUBS["hub_users"], "user_id",
                     _midnight("review_date"), layer, source_id)


# ---------------------------------------------------------------- satellites

def _smallest_nulls_last(cols: list[str]) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c).alias(c)]
    return F.min(F.struct(*parts)).alias("__best")


def sat_rows(rows: DataFrame, hub: Hub, key: str, sat_tag: str, time: Column, attrs: list[str],
             layer: str = PROCESSED, source_id: int = SOURCE_ID) -> DataFrame:
    """One row per ``(key, time)`` with a non-NULL key: the smallest attributes, NULLs last."""
    keyed = rows.filter(F.col(key).isNotNull()).withColumn(VALID_FROM, time)
    best = keyed.groupBy(key, VALID_FROM).agg(_smallest_nulls_last(attrs))
    sk = surrogate(hub, key, source_id)
    return best.select(
        hash_key(sk, " sat ", F.lit(sat_tag)).alias("sat_id"), sk.alias(hub.sk),
        *[F.col(f"__best.{c}").alias(c) for c in attrs],
        VALID_FROM, F.lit(None).cast("timestamp").alias(VALID_TO), F.lit(layer).alias(LAYER))


def sat_hosts(listings: DataFrame, response_times: DataFrame, layer: str = PROCESSED,
              source_id: int = SOURCE_ID) -> DataFrame:
    rows = lookup_id(listings, "host_response_time", response_times, "host_response_time", "response_time_id")
    return sat_rows(rows, HUBS["hub_hosts"], "host_id", " host ", F.col("valid_as_of"),
                    ["host_url", "host_name", "response_time_id"], layer, source_id)


def sat_listings(listings: DataFrame, locations: DataFrame, layer: str = PROCESSED,
                 source_id: int = SOURCE_ID) -> DataFrame:
    rows = lookup_id(listings, "neighbourhood", locations, "location_name", "location_id")
    return sat_rows(rows, HUBS["hub_listings"], "id", " listing ", F.col("valid_as_of"),
                    ["listing_url", "name", "location_id"], layer, source_id)


def sat_users(reviews: DataFrame, countries: DataFrame, layer: str = PROCESSED,
              source_id: int = SOURCE_ID) -> DataFrame:
    rows = lookup_id(reviews, "user_country", countries, "country", "country_id")
    return sat_rows(rows, HUBS["hub_users"], "user_id", " user ", _midnight("review_date"),
                    ["user_name", "country_id"], layer, source_id)


def sat_reviews(reviews: DataFrame, layer: str = PROCESSED, source_id: int = SOURCE_ID) -> DataFrame:
    return sat_rows(reviews, HUBS["hub_reviews"], "id", " review ", _midnight("review_date"),
                    ["review_date", "comments"], layer, source_id)


# ---------------------------------------------------------------- promotion

def promote_buffer(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Collapse consecutive equal versions per ``key`` and close each kept version.

    A row equal (NULL-safe) to the row just before it in ``valid_from`` order is
    dropped; each kept row's ``valid_to`` is the next kept row's ``valid_from``, NULL
    for the last, and every row becomes 'processed'. Rows of one key with the same
    ``valid_from`` are taken in attribute order, so the result does not depend on
    partition order. Idempotent.
    """
    w = Window.partitionBy(key).orderBy(VALID_FROM, *attrs)
    values = F.struct(*[F.col(c) for c in attrs])
    prev = F.lag(values).over(w)
    kept = rows.withColumn("__same", F.coalesce(values.eqNullSafe(prev) & prev.isNotNull(), F.lit(False)))
    kept = kept.filter(~F.col("__same")).drop("__same")
    return (kept.withColumn(VALID_TO, F.lead(VALID_FROM).over(w))
            .withColumn(LAYER, F.lit(PROCESSED)).select(*rows.columns))


LINK_PROMOTION = {
    "link_host_listing": ("sk_listing", ["sk_host"]),
    "link_review_listing": ("sk_review", ["sk_listing"]),
    "link_review_user": ("sk_review", ["sk_user"]),
    "sat_hosts": ("sk_host", ["host_url", "host_name", "response_time_id"]),
    "sat_listings": ("sk_listing", ["listing_url", "name", "location_id"]),
    "sat_users": ("sk_user", ["user_name", "country_id"]),
    "sat_reviews": ("sk_review", ["review_date", "comments"]),
}


# ---------------------------------------------------------------- whole-vault loads

REF_TABLES = ["ref_source_systems", *[d.table for d in DICTIONARIES]]
HUB_TABLES = list(HUBS)
LINK_TABLES = ["link_host_listing", "link_review_listing", "link_review_user"]
SAT_TABLES = ["sat_hosts", "sat_listings", "sat_users", "sat_reviews"]


def vault_root(spark: SparkSession, database: str) -> str:
    return f"{checkpoint_root(spark)}/brickyard/tables/{database}"


def load_reference_tables(spark: SparkSession, listings: DataFrame, reviews: DataFrame,
                          database: str = "vault", root: str | None = None) -> DataFrame:
    """Create the database and write the five reference tables; returns their row counts."""
    root = root or vault_root(spark, database)
    create_database(spark, database)
    publish_table(spark, source_systems(spark), f"{database}.ref_source_systems", root)
    number_labels(spark, listings, reviews, database, root)
    return table_row_counts(spark, {t: f"{database}.{t}" for t in REF_TABLES})


def number_labels(spark: SparkSession, listings: DataFrame, reviews: DataFrame, database: str, root: str) -> None:
    """Write the four dictionaries, or add the labels that they lack."""
    sources = {"listings": listings, "reviews": reviews}
    for d in DICTIONARIES:
        name = f"{database}.{d.table}"
        existing = spark.table(name) if table_exists(spark, name) else None
        built = build_dictionary(sources[d.extract], d, existing).checkpoint(eager=True)
        publish_table(spark, built, name, root)


def reference(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"{database}.{table}")


def vault_tables(spark: SparkSession, listings: DataFrame, reviews: DataFrame, database: str,
                 layer: str = PROCESSED, source_id: int = SOURCE_ID) -> dict[str, DataFrame]:
    """Every hub, link and satellite over the given rows, in load order."""
    def ref(t: str) -> DataFrame:
        return reference(spark, database, t)
    return {
        "hub_hosts": hub_hosts(listings, source_id),
        "hub_listings": hub_listings(listings, reviews, source_id),
        "hub_reviews": hub_reviews(reviews, source_id),
        "hub_users": hub_users(reviews, source_id),
        "link_host_listing": link_host_listing(listings, layer, source_id),
        "link_review_listing": link_review_listing(reviews, layer, source_id),
        "link_review_user": link_review_user(reviews, layer, source_id),
        "sat_hosts": sat_hosts(listings, ref("ref_response_times"), layer, source_id),
        "sat_listings": sat_listings(listings, ref("ref_listing_locations"), layer, source_id),
        "sat_users": sat_users(reviews, ref("ref_countries"), layer, source_id),
        "sat_reviews": sat_reviews(reviews, layer, source_id),
    }


def initial_load(spark: SparkSession, listings: DataFrame, reviews: DataFrame,
                 database: str = "vault", root: str | None = None) -> DataFrame:
    """Reference tables, then hubs, then links and satellites, each replaced whole."""
    root = root or vault_root(spark, database)
    load_reference_tables(spark, listings, reviews, database, root)
    for name, df in vault_tables(spark, listings, reviews, database).items():
        publish_table(spark, df, f"{database}.{name}", root)
    names = REF_TABLES + HUB_TABLES + LINK_TABLES + SAT_TABLES
    return table_row_counts(spark, {t: f"{database}.{t}" for t in names})


def promote_vault(spark: SparkSession, database: str, root: str | None = None) -> DataFrame:
    """Promote every link and satellite table of ``database`` and replace each in place.

    Each table is promoted by its own key and compared columns (``LINK_PROMOTION``);
    the promoted rows go to a new version folder before the table is switched, so a
    failure leaves the buffered table readable. Returns, per table, its rows and its
    open versions (``valid_to`` NULL, one per key).
    """
    root = root or vault_root(spark, database)
    for name, (key, attrs) in LINK_PROMOTION.items():
        table = f"{database}.{name}"
        publish_table(spark, promote_buffer(spark.table(table), key, attrs), table, root)
    parts = [spark.table(f"{database}.{name}")
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.count(F.when(F.col(VALID_TO).isNull(), 1)).alias("open_versions"))
             .select(F.lit(name).alias("table_name"), "row_count", "open_versions")
             for name in LINK_PROMOTION]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs over the extracts

def _extracts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_extract(spark, base_dir, "listings"), read_extract(spark, base_dir, "reviews")


def _dictionary_job(table: str):
    d = DICTIONARY[table]

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return build_dictionary(read_extract(spark, base_dir, d.extract), d)
    job.__name__ = f"{table}_job"
    job.__doc__ = f"The {table} dictionary over the {d.extract} extract."
    return job


ref_listing_locations_job = _dictionary_job("ref_listing_locations")
ref_response_times_job = _dictionary_job("ref_response_times")
ref_property_types_job = _dictionary_job("ref_property_types")
ref_countries_job = _dictionary_job("ref_countries")


def hub_hosts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hub_hosts(_extracts(spark, base_dir)[0])


def hub_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hub_listings(*_extracts(spark, base_dir))


def hub_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hub_reviews(_extracts(spark, base_dir)[1])


def hub_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hub_users(_extracts(spark, base_dir)[1])


def link_host_listing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_host_listing(_extracts(spark, base_dir)[0])


def link_review_listing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_review_listing(_extracts(spark, base_dir)[1])


def link_review_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_review_user(_extracts(spark, base_dir)[1])


def sat_hosts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = _extracts(spark, base_dir)[0]
    return sat_hosts(listings, build_dictionary(listings, DICTIONARY["ref_response_times"]))


def sat_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = _extracts(spark, base_dir)[0]
    return sat_listings(listings, build_dictionary(listings, DICTIONARY["ref_listing_locations"]))


def sat_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = _extracts(spark, base_dir)[1]
    return sat_users(reviews, build_dictionary(reviews, DICTIONARY["ref_countries"]))


def sat_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sat_reviews(_extracts(spark, base_dir)[1])


def _database_for(base_dir: str) -> str:
    return "vault_" + hashlib.sha256(base_dir.encode()).hexdigest()[:12]


def vault_reference_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_reference_tables(spark, *_extracts(spark, base_dir), database=_database_for(base_dir))


def vault_initial_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return initial_load(spark, *_extracts(spark, base_dir), database=_database_for(base_dir))


def load_for_reading(spark: SparkSession, base_dir: str) -> str:
    """Load the vault over the extracts in ``base_dir`` and return its database."""
    database = _database_for(base_dir) + "_directory"
    initial_load(spark, *_extracts(spark, base_dir), database=database)
    return database


def vault_promote_buffer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = _extracts(spark, base_dir)[0]
    buffered = sat_listings(listings, build_dictionary(listings, DICTIONARY["ref_listing_locations"]), BUFFER)
    key, attrs = LINK_PROMOTION["sat_listings"]
    return promote_buffer(buffered, key, attrs)


def vault_promote_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every link and satellite as buffered rows, then promote the whole vault."""
    listings, reviews = _extracts(spark, base_dir)
    database = _database_for(base_dir) + "_promoted"
    root = vault_root(spark, database)
    load_reference_tables(spark, listings, reviews, database, root)
    for name, df in vault_tables(spark, listings, reviews, database, BUFFER).items():
        if name in LINK_PROMOTION:
            publish_table(spark, df, f"{database}.{name}", root)
    return promote_vault(spark, database, root)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_dictionary(d: Dictionary) -> str:
    comma = "" if d.commas else f" AND NOT contains({d.label}, ',')"
    return f"""SELECT CAST(row_number() OVER (ORDER BY {d.label}) AS INT) AS id, {d.label} FROM (
  SELECT DISTINCT coalesce({d.column}, 'N/A') AS {d.label} FROM {d.extract} UNION SELECT 'N/A')
WHERE NOT regexp_matches({d.label}, '^[^A-Za-z]') AND NOT contains({d.label}, 'https')
  AND length({d.label}) <= {d.max_len}{comma}"""


REF_LISTING_LOCATIONS_SQL = _sql_dictionary(DICTIONARY["ref_listing_locations"])
REF_RESPONSE_TIMES_SQL = _sql_dictionary(DICTIONARY["ref_response_times"])
REF_PROPERTY_TYPES_SQL = _sql_dictionary(DICTIONARY["ref_property_types"])
REF_COUNTRIES_SQL = _sql_dictionary(DICTIONARY["ref_countries"])


def _sql_h(a: str, tag: str, b: str) -> str:
    return f"sha256(coalesce(CAST({a} AS VARCHAR), 'None') || '{tag}' || coalesce(CAST({b} AS VARCHAR), 'None'))"


def _sql_hub(hub: Hub, source: str) -> str:
    return (f"SELECT {_sql_h('k', hub.tag, '1')} AS {hub.sk}, CAST(k AS VARCHAR) AS {hub.key}, "
            f"CAST(1 AS INT) AS source_id FROM (SELECT DISTINCT k FROM ({source}) WHERE k IS NOT NULL)")


HUB_HOSTS_SQL = _sql_hub(HUBS["hub_hosts"], "SELECT host_id AS k FROM listings")
HUB_LISTINGS_SQL = _sql_hub(HUBS["hub_listings"],
                            "SELECT id AS k FROM listings UNION ALL SELECT listing_id FROM reviews")
HUB_REVIEWS_SQL = _sql_hub(HUBS["hub_reviews"], "SELECT id AS k FROM reviews")
HUB_USERS_SQL = _sql_hub(HUBS["hub_users"], "SELECT user_id AS k FROM reviews")


def _sql_link(source: str, left: Hub, lk: str, right: Hub, rk: str, time: str, layer: str = PROCESSED) -> str:
    ls, rs = _sql_h("l", left.tag, "1"), _sql_h("r", right.tag, "1")
    return (f"SELECT {_sql_h(ls, ' link ', rs)} AS link_id, {ls} AS {left.sk}, {rs} AS {right.sk}, "
            f"t AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, '{layer}' AS layer FROM ("
            f"SELECT DISTINCT {lk} AS l, {rk} AS r, {time} AS t FROM {source} "
            f"WHERE {lk} IS NOT NULL AND {rk} IS NOT NULL)")


LINK_HOST_LISTING_SQL = _sql_link("listings", HUBS["hub_hosts"], "host_id", HUBS["hub_listings"], "id",
                                  "valid_as_of")
LINK_REVIEW_LISTING_SQL = _sql_link("reviews", HUBS["hub_reviews"], "id", HUBS["hub_listings"], "listing_id",
                                    "CAST(review_date AS TIMESTAMP)")
LINK_REVIEW_USER_SQL = _sql_link("reviews", HUBS["hub_reviews"], "id", HUBS["hub_users"], "user_id",
                                 "CAST(review_date AS TIMESTAMP)")


def _sql_sat(source: str, hub: Hub, key: str, sat_tag: str, time: str, attrs: list[str],
             layer: str = PROCESSED) -> str:
    sk = _sql_h(key, hub.tag, "1")
    order = ", ".join(f"{a} NULLS LAST" for a in attrs)
    return f"""SELECT {_sql_h(sk, ' sat ', "'" + sat_tag + "'")} AS sat_id, {sk} AS {hub.sk}, {', '.join(attrs)},
  valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, '{layer}' AS layer FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}, valid_from ORDER BY {order}) AS rn
  FROM (SELECT *, {time} AS valid_from FROM ({source}) WHERE {key} IS NOT NULL)) WHERE rn = 1"""


def _sql_lookup(extract: str, column: str, d: Dictionary, out: str) -> str:
    return (f"SELECT x.*, CAST(coalesce(ref.id, 0) AS INT) AS {out} FROM {extract} x "
            f"LEFT JOIN ({_sql_dictionary(d)}) ref ON x.{column} = ref.{d.label}")


SAT_HOSTS_SQL = _sql_sat(_sql_lookup("listings", "host_response_time", DICTIONARY["ref_response_times"],
                                     "response_time_id"),
                         HUBS["hub_hosts"], "host_id", " host ", "valid_as_of",
                         ["host_url", "host_name", "response_time_id"])
SAT_LISTINGS_SQL = _sql_sat(_sql_lookup("listings", "neighbourhood", DICTIONARY["ref_listing_locations"],
                                        "location_id"),
                            HUBS["hub_listings"], "id", " listing ", "valid_as_of",
                            ["listing_url", "name", "location_id"])
SAT_USERS_SQL = _sql_sat(_sql_lookup("reviews", "user_country", DICTIONARY["ref_countries"], "country_id"),
                         HUBS["hub_users"], "user_id", " user ", "CAST(review_date AS TIMESTAMP)",
                         ["user_name", "country_id"])
SAT_REVIEWS_SQL = _sql_sat("SELECT * FROM reviews", HUBS["hub_reviews"], "id", " review ",
                           "CAST(review_date AS TIMESTAMP)", ["review_date", "comments"])

VAULT_PROMOTE_BUFFER_SQL = f"""WITH s AS ({_sql_sat(_sql_lookup("listings", "neighbourhood",
                                                      DICTIONARY["ref_listing_locations"], "location_id"),
                                          HUBS["hub_listings"], "id", " listing ", "valid_as_of",
                                          ["listing_url", "name", "location_id"], BUFFER)}),
marked AS (
  SELECT *, lag(valid_from) OVER w IS NOT NULL
            AND listing_url IS NOT DISTINCT FROM lag(listing_url) OVER w
            AND name IS NOT DISTINCT FROM lag(name) OVER w
            AND location_id IS NOT DISTINCT FROM lag(location_id) OVER w AS same
  FROM s WINDOW w AS (PARTITION BY sk_listing ORDER BY valid_from))
SELECT sat_id, sk_listing, listing_url, name, location_id, valid_from,
       lead(valid_from) OVER (PARTITION BY sk_listing ORDER BY valid_from) AS valid_to, 'processed' AS layer
FROM marked WHERE NOT same"""


def _sql_counts(queries: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({q})"
                              for t, q in queries.items())


_REF_SQL = {"ref_source_systems": "SELECT 1", "ref_listing_locations": REF_LISTING_LOCATIONS_SQL,
            "ref_response_times": REF_RESPONSE_TIMES_SQL, "ref_property_types": REF_PROPERTY_TYPES_SQL,
            "ref_countries": REF_COUNTRIES_SQL}
_VAULT_SQL = {"hub_hosts": HUB_HOSTS_SQL, "hub_listings": HUB_LISTINGS_SQL, "hub_reviews": HUB_REVIEWS_SQL,
              "hub_users": HUB_USERS_SQL, "link_host_listing": LINK_HOST_LISTING_SQL,
              "link_review_listing": LINK_REVIEW_LISTING_SQL, "link_review_user": LINK_REVIEW_USER_SQL,
              "sat_hosts": SAT_HOSTS_SQL, "sat_listings": SAT_LISTINGS_SQL, "sat_users": SAT_USERS_SQL,
              "sat_reviews": SAT_REVIEWS_SQL}
VAULT_REFERENCE_TABLES_SQL = _sql_counts(_REF_SQL)
VAULT_INITIAL_LOAD_SQL = _sql_counts({**_REF_SQL, **_VAULT_SQL})
VAULT_STREAM_LOAD_SQL = _sql_counts(_VAULT_SQL)


def encode_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lodging extracts as CSV messages on the hosts, listings and reviews topics."""
    from brickyard.streaming.messages import encode_messages
    return encode_messages(*_extracts(spark, base_dir))


def _sql_promoted_counts(source: str, key: str, attrs: list[str]) -> str:
    same = " AND ".join(f"{a} IS NOT DISTINCT FROM lag({a}) OVER w" for a in attrs)
    order = ", ".join(["valid_from", *[f"{a} NULLS FIRST" for a in attrs]])
    return f"""SELECT count(*) AS row_count, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions FROM (
  SELECT lead(valid_from) OVER (PARTITION BY {key} ORDER BY {order}) AS valid_to FROM (
    SELECT *, lag(valid_from) OVER w IS NOT NULL AND {same} AS same
    FROM ({source}) WINDOW w AS (PARTITION BY {key} ORDER BY {order})) WHERE NOT same)"""


_BUFFERED_SQL = {
    "link_host_listing": _sql_link("listings", HUBS["hub_hosts"], "host_id", HUBS["hub_listings"], "id",
                                   "valid_as_of", BUFFER),
    "link_review_listing": _sql_link("reviews", HUBS["hub_reviews"], "id", HUBS["hub_listings"], "listing_id",
                                     "CAST(review_date AS TIMESTAMP)", BUFFER),
    "link_review_user": _sql_link("reviews", HUBS["hub_reviews"], "id", HUBS["hub_users"], "user_id",
                                  "CAST(review_date AS TIMESTAMP)", BUFFER),
    "sat_hosts": SAT_HOSTS_SQL, "sat_listings": SAT_LISTINGS_SQL, "sat_users": SAT_USERS_SQL,
    "sat_reviews": SAT_REVIEWS_SQL,
}
VAULT_PROMOTE_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, row_count, open_versions FROM ({_sql_promoted_counts(q, *LINK_PROMOTION[t])})"
    for t, q in _BUFFERED_SQL.items())
