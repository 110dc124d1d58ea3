"""Similar movies against a plain count of all pairs."""

import random
import re

import pytest

from brickyard.plans import affinity
from tests.rowcompare import assert_same_rows, duck_rows, plan_text, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("active", [affinity.ACTIVE_LIKES, 4])
def test_job_matches_sql(spark, data_root, monkeypatch, scale, active):
    monkeypatch.setattr(affinity, "ACTIVE_LIKES", active)
    base = f"{data_root}/{scale}"
    cols, got = spark_rows(affinity.similar_movies_job(spark, base))
    dcols, want = duck_rows(base, affinity.SIMILAR_MOVIES_SQL)
    assert cols == dcols
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendations_match_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    cols, got = spark_rows(affinity.recommend_movies_job(spark, base))
    dcols, want = duck_rows(base, affinity.RECOMMEND_MOVIES_SQL)
    assert cols == dcols and want
    assert_same_rows(got, want)


def test_viewer_who_likes_a_tenth_of_all_movies(spark, monkeypatch):
    monkeypatch.setattr(affinity, "ACTIVE_LIKES", 25)
    draw = random.Random(3)
    rows = [(u, int(draw.paretovariate(0.6)) % 900, draw.choice([3.0, 4.0, 5.0, None, float("nan")])) for u in range(900) for _ in range(12)]
    rows += [(5000 + u, m, 4.5) for u in range(60) for m in range(u % 10, 900, 10)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    liked = {}
    for u, m, r in rows:
        if r is not None and r >= 4:
            liked.setdefault(m, set()).add(u)
    want = []
    for m, own in liked.items():
        near = sorted((-len(own & other) / len(own | other), n, len(own & other)) for n, other in liked.items()
                      if n != m and len(own & other) >= 5)
        want += [(m, k + 1, n, c, -s) for k, (s, n, c) in enumerate(near[:10])]
    assert len(want) > 1000
    assert_same_rows(spark_rows(affinity.similar_movies(table))[1], want)


def test_tasks_are_sized_by_what_they_make(spark, monkeypatch):
    monkeypatch.setattr(affinity, "ACTIVE_LIKES", 25)
    monkeypatch.setattr(affinity, "TASK_ROWS", 10_000)
    rows = [(u, m, 5.0) for u in range(60) for m in range(100)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    similar = affinity.similar_movies(table)
    assert re.search(r"hashpartitioning\(user_id#\d+L, i#\d+, j#\d+, 30\), REPARTITION_BY_NUM", plan_text(similar))


def test_pairs_are_added_up_by_as_many_tasks_as_they_fill(spark, monkeypatch):
    monkeypatch.setattr(affinity, "ACTIVE_LIKES", 50)
    monkeypatch.setattr(affinity, "TASK_ROWS", 10_000)
    rows = [(u, m, 5.0) for u in range(60) for m in range(100 if u < 40 else 40)]     # 198,000 and 15,600 pairs
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    similar = affinity.similar_movies(table)
    assert re.search(r"hashpartitioning\(movie_id_a#\d+L, movie_id_b#\d+L, 22\), REPARTITION_BY_NUM", plan_text(similar))
    assert {(r.similar_movie_id, r.common_fans) for r in similar.where("movie_id = 0").collect()} == {(m, 60) for m in range(1, 11)}


def test_recommendations_are_dealt_by_viewer(spark, monkeypatch):
    monkeypatch.setattr(affinity, "TASK_ROWS", 3_000)
    table = spark.createDataFrame([(u, m, 5.0) for u in range(60) for m in range(100)], "user_id long, movie_id long, rating double")
    similar = spark.createDataFrame([(1, 1, 200)], "movie_id long, rank int, similar_movie_id long")
    recommended = affinity.recommend_movies(table, similar)
    assert re.search(r"hashpartitioning\(user_id#\d+L, 22\), REPARTITION_BY_NUM", plan_text(recommended))
