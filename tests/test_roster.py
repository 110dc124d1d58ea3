"""Hero tournament steps against their reference SQL, on clean and on odd tables."""

import pytest
from pyspark.sql import functions as F

from brickyard.plans import roster as ro
from tests.rowcompare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (ro.consolidate_heroes_job, ro.CONSOLIDATE_HEROES_SQL),
    (ro.draw_teams_job, ro.DRAW_TEAMS_SQL),
    (ro.name_teams_job, ro.NAME_TEAMS_SQL),
    (ro.assign_roles_job, ro.ASSIGN_ROLES_SQL),
    (ro.team_scorecard_job, ro.TEAM_SCORECARD_SQL),
    (ro.draw_groups_job, ro.DRAW_GROUPS_SQL),
    (ro.group_matches_job, ro.GROUP_MATCHES_SQL),
    (ro.group_standings_job, ro.GROUP_STANDINGS_SQL),
    (ro.group_winners_job, ro.GROUP_WINNERS_SQL),
    (ro.seeded_playoff_job, ro.SEEDED_PLAYOFF_SQL),
    (ro.hero_tournament_job, ro.HERO_TOURNAMENT_SQL),
    (ro.lowercase_columns_job, ro.LOWERCASE_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    cols, got = spark_rows(job(spark, base))
    dcols, want = duck_rows(base, sql)
    assert cols == dcols
    assert_same_rows(got, want)


def test_draw_is_independent_of_partitioning(spark, small_dir):
    heroes = ro.consolidate_heroes(spark.read.parquet(f"{small_dir}/heroes.parquet"))
    a = ro.draw_teams(heroes).collect()
    b = ro.draw_teams(heroes.repartition(7, "alignment")).collect()
    assert sorted(a) == sorted(b)
    sizes = ro.draw_teams(heroes).groupBy("team_id").count().select(F.min("count"), F.max("count")).first()
    assert tuple(sizes) == (5, 5)


def test_group_laws(spark, small_dir):
    heroes, teams = ro._stage(spark, small_dir)
    drawn = ro.draw_groups(teams, groups=3)
    sizes = [r["count"] for r in drawn.groupBy("group_id").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    matches = ro.group_matches(ro.team_strength(heroes, teams), drawn)
    per_group = {r["group_id"]: r["count"] for r in matches.groupBy("group_id").count().collect()}
    sizes_by_group = {r["group_id"]: r["count"] for r in drawn.groupBy("group_id").count().collect()}
    for g, n in sizes_by_group.items():
        assert per_group.get(g, 0) == n * (n - 1) // 2
    assert matches.filter(F.col("points_a") + F.col("points_b") != 3).count() == 0


def test_lowercase_columns_moves_kept_names_first(spark):
    df = spark.createDataFrame([(1, "a", True)], "Name int, ID string, Flag boolean")
    out = ro.lowercase_columns(df, ["Flag"])
    assert out.columns == ["Flag", "name", "id"]
    with pytest.raises(ValueError):
        ro.lowercase_columns(df, ["missing"])
