"""Vault builders against reference SQL, plus ids, promotion, messages and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brickyard.plans import vault as v
from brickyard.sources.catalog import publish_table
from brickyard.sources.extracts import extract_schema, read_extract
from brickyard.streaming import messages as m
from brickyard.streaming import vault_load as vl
from tests.rowcompare import assert_same_rows, duck_rows, plan_text, spark_rows

NAMES = ["ref_listing_locations", "ref_response_times", "ref_property_types", "ref_countries", "hub_hosts",
         "hub_listings", "hub_reviews", "hub_users", "link_host_listing", "link_review_listing",
         "link_review_user", "sat_hosts", "sat_listings", "sat_users", "sat_reviews", "vault_promote_buffer",
         "vault_promote_all"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    cols, got = spark_rows(getattr(v, f"{name}_job")(spark, base))
    dcols, want = duck_rows(base, getattr(v, f"{name.upper()}_SQL"))
    assert cols == dcols
    assert_same_rows(got, want)


def test_known_host_key(spark):
    got = v.hub_hosts(spark.createDataFrame([(42,), (42,), (None,)], "host_id bigint")).collect()
    assert [r.sk_host for r in got] == ["233d528b8c27ffbe7ea2e693b0d2652e10be766738275617411abc17201a962e"]


def test_initial_load_counts_laws_and_rerun(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in v.vault_initial_load_job(spark, odd_dir).collect()}
    _, want = duck_rows(odd_dir, v.VAULT_INITIAL_LOAD_SQL)
    assert counts == dict(want)
    db = v._database_for(odd_dir)
    for link, hub, sk in [("link_host_listing", "hub_hosts", "sk_host"), ("link_host_listing", "hub_listings", "sk_listing"),
                          ("sat_users", "hub_users", "sk_user"), ("link_review_user", "hub_reviews", "sk_review")]:
        orphans = spark.table(f"{db}.{link}").join(spark.table(f"{db}.{hub}"), sk, "left_anti")
        assert orphans.count() == 0
    again = {r.table_name: r.row_count for r in v.vault_initial_load_job(spark, odd_dir).collect()}
    assert again == counts


def test_dictionary_ids_stay_put_when_labels_arrive(spark):
    d = v.DICTIONARY["ref_countries"]
    first = spark.createDataFrame([("Mexico",), (None,), ("12345",), ("",)], "user_country string")
    old = v.build_dictionary(first, d).collect()
    assert sorted((r.id, r.country) for r in old) == [(1, ""), (2, "Mexico"), (3, "N/A")]
    later = spark.createDataFrame([("Austria",), ("Mexico",), ("Zambia",)], "user_country string")
    new = v.build_dictionary(later, d, spark.createDataFrame(old)).collect()
    assert sorted((r.id, r.country) for r in new) == [(1, ""), (2, "Mexico"), (3, "N/A"), (4, "Austria"), (5, "Zambia")]


def test_promotion_collapses_and_is_idempotent(spark):
    t = [dt.datetime(2023, mo, 15) for mo in (3, 6, 9, 12)]
    rows = [("s", "k", "u", "a", 1, t[0]), ("s", "k", "u", "a", 1, t[1]), ("s", "k", "u", None, 1, t[2]),
            ("s", "k", "u", None, 1, t[3]), ("s", "j", "u", "a", 2, t[0])]
    df = spark.createDataFrame(rows, "sat_id string, sk_listing string, listing_url string, name string, "
                                     "location_id int, valid_from timestamp").withColumns(
        {"valid_to": F.lit(None).cast("timestamp"), "layer": F.lit("buffer")})
    once = v.promote_buffer(df, "sk_listing", ["listing_url", "name", "location_id"])
    got = sorted((r.sk_listing, r.valid_from, r.valid_to, r.layer) for r in once.collect())
    assert got == [("j", t[0], None, "processed"), ("k", t[0], t[2], "processed"), ("k", t[2], None, "processed")]
    twice = v.promote_buffer(once, "sk_listing", ["listing_url", "name", "location_id"])
    assert_same_rows(spark_rows(twice)[1], spark_rows(once)[1])


def _odd_reviews(spark):
    # Made-up reviews for the test: quotes, commas, line breaks, spaces, empty text and NULLs.
    rows = [(1, 10, 100, 'Ann "Jo"', "Spain, south", dt.date(2020, 1, 2), 'Nice,\n"really" nice '),
            (2, 10, 101, " Bob", None, dt.date(2020, 1, 3), ""), (3, None, 102, None, "", dt.date(2020, 1, 4), None),
            (4, 11, 100, "Čeněk 🙂", "N/A", dt.date(2020, 1, 5), "\r\nline"), (4, 11, 100, "Čeněk 🙂", "N/A",
                                                                              dt.date(2020, 1, 5), "\r\nline")]
    return spark.createDataFrame(rows, extract_schema("reviews"))


def test_messages_round_trip_odd_text(spark):
    reviews = _odd_reviews(spark)
    msgs = m.encode_topic(reviews, "reviews")
    lines = sorted(bytes(r.value).decode() for r in msgs.collect())
    assert '2,10,101," Bob",,2020-01-03,""' in lines and "3,,102,,\"\",2020-01-04," in lines
    back = m.decode_topic(msgs, "reviews")
    assert_same_rows(spark_rows(back)[1], spark_rows(reviews)[1])


def test_stream_load_replay_adds_nothing(spark, small_dir, scratch):
    listings, reviews = read_extract(spark, small_dir, "listings"), read_extract(spark, small_dir, "reviews")
    db = "vault_replay_test"
    v.load_reference_tables(spark, listings, reviews, db, f"{scratch}/tables")
    m.encode_messages(listings, reviews).repartition(3).write.parquet(f"{scratch}/log")
    vl.stream_load_vault(spark, m.message_file_stream(spark, f"{scratch}/log", 1), db, f"{scratch}/ck1", f"{scratch}/tables")
    first = {r.table_name: r.row_count for r in vl.vault_counts(spark, db).collect()}
    # The same messages delivered again, through a fresh checkpoint, add no row.
    vl.stream_load_vault(spark, m.message_file_stream(spark, f"{scratch}/log"), db, f"{scratch}/ck2", f"{scratch}/tables")
    assert {r.table_name: r.row_count for r in vl.vault_counts(spark, db).collect()} == first
    _, want = duck_rows(small_dir, v.VAULT_STREAM_LOAD_SQL)
    assert first == dict(want)
    assert spark.table(f"{db}.sat_hosts").filter(F.col("layer") != "buffer").count() == 0


def test_stream_load_parses_a_topic_once_for_all_its_tables(spark, scratch, monkeypatch):
    listings, reviews = spark.createDataFrame([], extract_schema("listings")), _odd_reviews(spark)
    v.load_reference_tables(spark, listings, reviews, "vault_parse_test", f"{scratch}/tables")
    m.encode_messages(listings, reviews).write.parquet(f"{scratch}/log")
    plans = {}
    monkeypatch.setattr(vl, "append_new", lambda rows, table, keys: plans.update({table: plan_text(rows)}))
    vl.stream_load_vault(spark, m.message_file_stream(spark, f"{scratch}/log"), "vault_parse_test", f"{scratch}/ck", f"{scratch}/tables")
    above_cache, _, cached = plans["vault_parse_test.sat_reviews"].partition("InMemoryRelation")
    assert "from_csv" in cached and "from_csv" not in above_cache


def test_small_batch_meets_a_large_table_without_shuffles(spark, scratch, monkeypatch):
    t = dt.datetime(2024, 1, 1)
    held = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("link_id"), F.lit(t).alias("valid_from"),
                                      F.lit("processed").alias("layer"))
    publish_table(spark, held, "default.held_links", f"{scratch}/tables")
    known = held.first().link_id
    batch = spark.sql("""SELECT * FROM VALUES (:known, TIMESTAMP '2024-01-01', 'buffer'), (:known, TIMESTAMP '2024-01-02', 'buffer'),
        ('new', TIMESTAMP '2024-01-01', 'buffer'), ('new', NULL, 'buffer'), (NULL, TIMESTAMP '2024-01-01', 'buffer')
        AS rows(link_id, valid_from, layer)""", args={"known": known})
    plans, append = [], vl.append_table
    monkeypatch.setattr(vl, "append_table", lambda rows, table: (plans.append(plan_text(rows)), append(rows, table)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        for _ in range(2):      # a key with a null is never found, so its row comes again
            vl.append_new(batch, "default.held_links", ["link_id", "valid_from"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not any("SortMergeJoin" in p for p in plans)
    added = spark.table("default.held_links").where("layer = 'buffer'")
    assert_same_rows(spark_rows(added)[1], [(known, t + dt.timedelta(1), "buffer"), ("new", t, "buffer"),
                                            *[("new", None, "buffer"), (None, t, "buffer")] * 2])
