"""Hand-written cases: large ids, odd titles, many teams, replaced tables and repeated batches."""

import pytest
from pyspark.sql import functions as F

from brickyard.functions.text import clean_title, parse_int_text
from brickyard.plans import catalogue, roster
from brickyard.sources.catalog import create_database, publish_table


def test_large_ids_and_titles_with_line_breaks(spark):
    rows = [("1234567890123456789", "Two\nLines: The (1999)"), (" 42 ", "Plain (2001)"), ("99999999999999999999", "x: y"), ("4 2", "An")]
    got = spark.createDataFrame(rows, "id string, title string").select(parse_int_text("id"), clean_title("title")).collect()
    assert [tuple(r) for r in got] == [(1234567890123456789, "The Two\nLines"), (42, "Plain"), (None, "x: y"), (None, "An")]


def test_number_of_groups_does_not_depend_on_teams(spark):
    groups = roster.draw_groups(spark.range(5000).withColumnRenamed("id", "team_id"))
    sizes = [r["count"] for r in groups.groupBy("group_id").count().collect()]
    assert sizes == [1250] * 4


def test_every_eligible_artist_is_dealt(spark):
    artists = spark.range(200).select(F.concat(F.lit("a"), "id").alias("artist_name"), (F.col("id") % 2 == 0).alias("eligible"))
    dealt = catalogue.seeded_lineups(artists)
    assert dealt.count() == 100 and dealt.groupBy("lineup_id").count().where("count > 7").count() == 0


def test_partitioned_table_is_replaced_whole(spark, scratch):
    create_database(spark, "edge_cases")
    for rows in ([("AT", 1), ("", 2), (None, 3), ("DE", 4)], [("", 5), ("DE", 6)]):
        publish_table(spark, spark.createDataFrame(rows, "country string, n int"), "edge_cases.users", scratch, partition_by=["country"])
        assert sorted(tuple(r) for r in spark.table("edge_cases.users").select("country", "n").collect() if r.country is not None) == sorted(
            r for r in rows if r[0] is not None)
        assert spark.table("edge_cases.users").count() == len(rows)


def test_nulls_have_a_partition_of_their_own(spark, scratch):
    create_database(spark, "edge_cases")
    rows = [(None, 1), ("", 2), ("=", 3), ("AT", 4)]
    publish_table(spark, spark.createDataFrame(rows, "country string, n int"), "edge_cases.places", scratch, partition_by=["country"])
    table = spark.table("edge_cases.places")
    assert sorted(tuple(r)[1:] for r in table.collect()) == [(1, None), (2, "="), (3, "=="), (4, "AT")]
    assert {r.n: r.country for r in table.collect()} == {n: country for country, n in rows}


def test_reader_of_a_partitioned_table_is_not_disturbed_by_a_load(spark, scratch):
    create_database(spark, "edge_cases")
    publish = lambda n: publish_table(spark, spark.range(n), "edge_cases.numbers", scratch, partition_by=["id"])
    publish(3)
    reader = spark.table("edge_cases.numbers")
    publish(5)
    assert reader.count() == 3 and spark.table("edge_cases.numbers").count() == 5
