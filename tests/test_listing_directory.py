"""The listing directory against SQL over the extracts."""

import datetime as dt

import pytest

from brickyard.plans import listing_directory as ld
from tests.rowcompare import assert_same_rows, duck_rows, spark_rows

# Labels are looked up in the dictionaries, so only values that these keep can show.
DIRECTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM listings WHERE valid_as_of <= TIMESTAMP '2023-10-01'),
r AS (SELECT DISTINCT id, listing_id, user_id, review_date FROM reviews WHERE review_date <= DATE '2023-10-01'),
newest AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_as_of DESC) = 1),
counted AS (SELECT listing_id, count(DISTINCT id) AS n, count(DISTINCT user_id) AS people, max(review_date) AS last
            FROM r GROUP BY listing_id)
SELECT coalesce(newest.id, listing_id) AS listing_id, newest.name, host_id,
       coalesce(n, 0) AS review_count, coalesce(people, 0) AS reviewer_count, last AS last_review_date
FROM newest FULL JOIN counted ON newest.id = listing_id"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_directory_matches_the_extracts(spark, request, which):
    base = request.getfixturevalue(which)
    full = ld.listing_directory_job(spark, base)
    cols, got = spark_rows(full.drop("location_name", "host_name", "host_response_time"))
    want_cols, want = duck_rows(base, DIRECTORY_SQL)
    assert cols == want_cols
    assert_same_rows(got, want)


def test_latest_row_about_a_host_names_it(spark):
    day = [dt.datetime(2023, month, 1) for month in (3, 6, 12)]
    frame = spark.createDataFrame
    tables = {
        "ref_listing_locations": frame([(1, "N/A"), (2, "Old Town")], "id int, location_name string"),
        "ref_response_times": frame([(1, "within a day")], "id int, host_response_time string"),
        "hub_hosts": frame([("h", "7")], "sk_host string, host_id string"),
        "hub_listings": frame([("a", "1"), ("b", "2"), ("c", "3")], "sk_listing string, listing_id string"),
        "link_host_listing": frame([("h", "a", day[0]), ("h", "b", day[1])], "sk_host string, sk_listing string, valid_from timestamp"),
        "sat_hosts": frame([("h", "Ann", 1, day[0]), ("h", "Anna", 0, day[1]), ("h", "late", 1, day[2])],
                           "sk_host string, host_name string, response_time_id int, valid_from timestamp"),
        "sat_listings": frame([("a", "Loft", 2, day[0]), ("b", "Hut", 0, day[1])],
                              "sk_listing string, name string, location_id int, valid_from timestamp"),
        "link_review_listing": frame([("r", "c", day[1]), ("s", "c", day[2])], "sk_review string, sk_listing string, valid_from timestamp"),
        "link_review_user": frame([("r", "u", day[1]), ("s", "v", day[2])], "sk_review string, sk_user string, valid_from timestamp"),
    }
    got = sorted(tuple(r) for r in ld.listing_directory(tables, ld.DEFAULT_DAY).collect())
    assert got == [(1, "Loft", "Old Town", 7, "Anna", None, 0, 0, None), (2, "Hut", None, 7, "Anna", None, 0, 0, None),
                   (3, None, None, None, None, None, 1, 1, day[1].date())]
