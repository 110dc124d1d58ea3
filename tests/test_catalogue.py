"""Festival catalogue jobs against reference SQL, and the line-up rules."""

import pytest
from pyspark.sql import functions as F

from brickyard.plans import catalogue as ca
from tests.rowcompare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (ca.primary_artist_job, ca.PRIMARY_ARTIST_SQL),
    (ca.drop_homonyms_job, ca.DROP_HOMONYMS_SQL),
    (ca.artist_eligibility_job, ca.ARTIST_ELIGIBILITY_SQL),
    (ca.fan_favourites_job, ca.FAN_FAVOURITES_SQL),
    (ca.set_lists_job, ca.SET_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    cols, got = spark_rows(job(spark, base))
    dcols, want = duck_rows(base, sql)
    assert cols == dcols
    assert_same_rows(got, want)


def test_audit_flags_each_rule(spark):
    # Made-up artists for the test.
    elig = spark.createDataFrame(
        [("a", True, True), ("b", True, False), ("c", True, False), ("d", True, True)],
        "artist_name string, eligible boolean, energetic boolean")
    fav = spark.createDataFrame([(1, "a", 2.0, "Main Stage - a")],
                                "rank int, artist_name string, ratio double, stage_label string")
    kept = spark.createDataFrame(
        [("a", "GE", "K-Pop; dance"), ("b", "GE", "Rock"), ("c", "US", "thrash metal"), ("d", "US", "rap")],
        "artist_name string, country string, tags string")
    lineups = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "d")], "lineup_id int, artist_name string")
    got = {(r.lineup_id, r.rule) for r in ca.audit_lineups(lineups, elig, fav, ca.genre_profile(kept), size=2).collect()}
    assert got == {(1, "genre_mix_1"), (2, "one_favourite"), (2, "genre_mix_2")}


def test_plan_obeys_the_rules(spark):
    # Made-up catalogue with enough eligible acts for seven full line-ups.
    genres = ["k-pop", "rock", "thrash metal", "rap", "pop", "Indie Rock; K-Pop", "metal; dance"]
    rows = [(f"x{i:02d}", "GE", genres[i % len(genres)]) for i in range(70)]
    kept = spark.createDataFrame(rows, "artist_name string, country string, tags string")
    elig = spark.createDataFrame([(f"x{i:02d}", True, i % 4 == 0) for i in range(70)],
                                 "artist_name string, eligible boolean, energetic boolean")
    fav = spark.createDataFrame([(r, f"x{r * 3:02d}", 1.0 / r, f"Main Stage - x{r * 3:02d}") for r in range(1, 8)],
                                "rank int, artist_name string, ratio double, stage_label string")
    prof = ca.genre_profile(kept)
    plan = ca.plan_lineups(elig, fav, prof)
    assert plan.count() == plan.select("artist_name").distinct().count() == 49
    sizes = [r["count"] for r in plan.groupBy("lineup_id").count().collect()]
    assert sorted(sizes) == [7] * 7
    assert ca.audit_lineups(plan, elig, fav, prof).count() == 0


def test_plan_keeps_energetic_acts_for_later_lineups(spark):
    # Made-up catalogue: exactly 49 acts, of which 14 are energetic and none is a headliner.
    names = [f"x{i:02d}" for i in range(49)]
    kept = spark.createDataFrame([(n, "GE", "rock" if i % 7 == 3 else "k-pop" if i % 7 == 4 else "pop")
                                  for i, n in enumerate(names)], "artist_name string, country string, tags string")
    elig = spark.createDataFrame([(n, True, i >= 35) for i, n in enumerate(names)],
                                 "artist_name string, eligible boolean, energetic boolean")
    fav = spark.createDataFrame([(r, names[r * 2], 1.0 / r, f"Main Stage - {names[r * 2]}") for r in range(1, 8)],
                                "rank int, artist_name string, ratio double, stage_label string")
    prof = ca.genre_profile(kept)
    plan = ca.plan_lineups(elig, fav, prof)
    assert plan.select("artist_name").distinct().count() == 49
    assert ca.audit_lineups(plan, elig, fav, prof).collect() == []


def test_plan_on_scarce_data_keeps_the_genre_rules(spark, data_root):
    base = f"{data_root}/sf0.1"
    songs, kept, elig = ca._inputs(spark, base)
    fav = ca.fan_favourites(elig, kept)
    prof = ca.genre_profile(kept)
    plan = ca.plan_lineups(elig, fav, prof)
    assert plan.count() == plan.select("artist_name").distinct().count()
    found = ca.audit_lineups(plan, elig, fav, prof).collect()
    assert not [r for r in found if r.rule == "one_favourite"]
    # A genre clash is only allowed when the headliner's own tags hold both sides.
    heads = {r["rank"]: r for r in fav.join(prof, "artist_name").collect()}
    for r in found:
        if r.rule.startswith("genre_mix"):
            i = int(r.rule.rsplit("_", 1)[1]) - 1
            head = heads[r.lineup_id]
            assert head[f"mix{i}_a"] and head[f"mix{i}_b"]
    full = ca.festival_lineup_plan_job(spark, base)
    assert full.filter(F.col("stage_label") != "").count() == fav.count()
    incomplete = {r.lineup_id for r in found}
    assert {r.lineup_id for r in full.filter("broken_rules <> ''").collect()} == incomplete
