"""Movie warehouse jobs against their reference SQL, on clean and on odd tables."""

import pytest

from brickyard.plans import warehouse as wh
from tests.rowcompare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (wh.curate_viewers_job, wh.CURATE_VIEWERS_SQL, False),
    (wh.curate_ratings_job, wh.CURATE_RATINGS_SQL, False),
    (wh.genre_dictionary_job, wh.GENRE_DICTIONARY_SQL, False),
    (wh.curate_movies_job, wh.CURATE_MOVIES_SQL, False),
    (wh.curate_tags_job, wh.CURATE_TAGS_SQL, False),
    (wh.avg_rating_by_year_job, wh.AVG_RATING_BY_YEAR_SQL, True),
    (wh.acclaimed_titles_job, wh.ACCLAIMED_TITLES_SQL, False),
    (wh.count_inactive_viewers_job, wh.COUNT_INACTIVE_VIEWERS_SQL, False),
    (wh.repeated_tags_job, wh.REPEATED_TAGS_SQL, False),
    (wh.largest_tag_sets_job, wh.LARGEST_TAG_SETS_SQL, True),
    (wh.top_movies_job, wh.TOP_MOVIES_SQL, True),
    (wh.movie_profile_job, wh.MOVIE_PROFILE_SQL, False),
    (wh.movie_load_rejects_job, wh.MOVIE_LOAD_REJECTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    base = request.getfixturevalue(which)
    cols, got = spark_rows(job(spark, base))
    dcols, want = duck_rows(base, sql)
    assert cols == dcols
    assert_same_rows(got, want, ordered=ordered)


def test_profile_keeps_movies_named_by_one_table_only(spark):
    movies = spark.createDataFrame([(1, "Heat: The (1999)", "Drama|Crime"), (2, "Plain", "(no genres listed)")],
                                   "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 1, None), (1, 9, 2.0)], "user_id bigint, movie_id bigint, rating double")
    tags = spark.createDataFrame([(1, " 8 ", "b"), (2, "8", "a"), (3, "n/a", "a")], "user_id bigint, movie_id string, tag string")
    got = {r.movie_id: tuple(r)[1:] for r in wh.movie_profile(movies, ratings, tags).collect()}
    assert got == {
        1: (True, "The Heat", 1999, ["Drama", "Crime"], 2, 4.0, 0, None),
        2: (True, "Plain", None, [], 0, None, 0, None),
        8: (False, None, None, None, 0, None, 2, "a"),
        9: (False, None, None, None, 1, 2.0, 0, None)}


def test_load_fills_all_six_tables(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in wh.movie_warehouse_load_job(spark, odd_dir).collect()}
    assert counts == dict(duck_rows(odd_dir, wh.MOVIE_WAREHOUSE_LOAD_SQL)[1])
    for table, sql in [("users", wh.CURATE_VIEWERS_SQL), ("ratings", wh.CURATE_RATINGS_SQL), ("genres", wh.GENRE_DICTIONARY_SQL),
                       ("movies", wh.CURATE_MOVIES_SQL), ("tags", wh.CURATE_TAGS_SQL)]:
        cols, want = duck_rows(odd_dir, sql)
        assert_same_rows(spark_rows(spark.table(f"movie_warehouse.{table}").select(*cols))[1], want)
    raw = spark.read.parquet(f"{odd_dir}/movie_tags.parquet")
    assert spark.table("movie_warehouse.tags_raw").count() == raw.count()
    years = spark.table("movie_warehouse.users").select("registration_year", "by_registration_year").distinct().collect()
    assert all(year == folder for year, folder in years)
