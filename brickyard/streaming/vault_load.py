"""Incremental vault load from the hosts, listings and reviews message streams.

Each micro-batch is decoded per topic and appended to hubs first, then to links and
satellites (marked 'buffer'). Every append is idempotent: a row goes in only when its
key (hubs) or its ``(key, valid_from)`` (links, satellites) is not in the table yet,
so a micro-batch replayed after a failure adds nothing it already added. The lookup of
present keys scans the key columns of the target table once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from brickyard.plans import vault as v
from brickyard.sources.catalog import append_table, ensure_table, table_row_counts
from brickyard.streaming.messages import TOPICS, decode_topic

TABLE_KEYS = {
    **{name: [hub.sk] for name, hub in v.HUBS.items()},
    **{name: ["link_id", v.VALID_FROM] for name in v.LINK_TABLES},
    "sat_hosts": ["sk_host", v.VALID_FROM], "sat_listings": ["sk_listing", v.VALID_FROM],
    "sat_users": ["sk_user", v.VALID_FROM], "sat_reviews": ["sk_review", v.VALID_FROM],
}


def batch_tables(spark: SparkSession, topics: dict[str, DataFrame], database: str) -> dict[str, DataFrame]:
    """Hub, link and satellite rows of one batch's decoded rows, given by topic, in load order."""
    hosts, listings, reviews = topics["hosts"], topics["listings"], topics["reviews"]

    def ref(t: str) -> DataFrame:
        return v.reference(spark, database, t)
    host_keys = hosts.select("host_id").unionByName(listings.select("host_id"))
    listing_keys = listings.select(F.col("id").alias("k")).unionByName(reviews.select(F.col("listing_id").alias("k")))
    return {
        "hub_hosts": v.hub_rows(v.HUBS["hub_hosts"], host_keys),
        "hub_listings": v.hub_rows(v.HUBS["hub_listings"], listing_keys),
        "hub_reviews": v.hub_reviews(reviews),
        "hub_users": v.hub_users(reviews),
        "link_host_listing": v.link_host_listing(listings, v.BUFFER),
        "link_review_listing": v.link_review_listing(reviews, v.BUFFER),
        "link_review_user": v.link_review_user(reviews, v.BUFFER),
        "sat_hosts": v.sat_hosts(hosts, ref("ref_response_times"), v.BUFFER),
        "sat_listings": v.sat_listings(listings, ref("ref_listing_locations"), v.BUFFER),
        "sat_users": v.sat_users(reviews, ref("ref_countries"), v.BUFFER),
        "sat_reviews": v.sat_reviews(reviews, v.BUFFER),
    }


def _cached(df: DataFrame) -> DataFrame:
    """``df`` computed and cached, so that joins with it are planned by its real size."""
    df = df.persist()
    df.count()
    return df


def append_new(rows: DataFrame, table: str, keys: list[str]) -> None:
    """Append the rows whose keys the table does not hold yet.

    A small batch is broadcast to the table's keys, and the few that it repeats back to
    its rows, so neither is shuffled; a large one is joined by shuffling.
    """
    rows = rows.persist()
    present = _cached(rows.sparkSession.table(table).select(*keys).join(rows.select(*keys), keys, "left_semi"))
    append_table(rows.join(present, keys, "left_anti"), table)
    present.unpersist()
    rows.unpersist()


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def stream_load_vault(spark: SparkSession, messages: DataFrame, database: str, checkpoint: str,
                      root: str | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Load every message available now into the vault's hubs, links and satellites.

    The reference tables must exist in ``database`` (see
    :func:`brickyard.plans.vault.load_reference_tables`); missing hub, link and
    satellite tables are created empty.
    """
    root = root or v.vault_root(spark, database)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Up to seven tables read a topic, so its messages are parsed once.
        topics = {topic: _cached(decode_topic(batch, topic)) for topic in TOPICS}
        batch.unpersist()
        for name, rows in batch_tables(spark, topics, database).items():
            table = f"{database}.{name}"
            ensure_table(spark, table, _ddl(rows), root)
            append_new(rows, table, TABLE_KEYS[name])
        for rows in topics.values():
            rows.unpersist()

    query = (messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def vault_counts(spark: SparkSession, database: str) -> DataFrame:
    names = v.HUB_TABLES + v.LINK_TABLES + v.SAT_TABLES
    return table_row_counts(spark, {t: f"{database}.{t}" for t in names})
