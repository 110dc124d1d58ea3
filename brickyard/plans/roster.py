"""Hero tournament: consolidate records, draw teams and groups, play every match.

The steps are table operations over any number of heroes, teams and groups; nothing
loops over data rows. The only loop is over playoff rounds (log2 of the group count).

Scale notes
-----------
* Per-name and per-team picks are ``min(struct(sort key, row))`` aggregates, combined
  map-side, so a name repeated a million times is as cheap as any other.
* Seeded draws number rows with the distributed two-phase :func:`number_rows`.
* Team-level arrays hold at most ``size`` members (a parameter), so collecting a team
  into one array is bounded. Standings count wins without pairing teams; only the list of
  all matches grows with the square of the group size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from brickyard.functions import clamp_non_negative, seeded_digest
from brickyard.operators.cleaning import lowercase_columns
from brickyard.operators.dominance import majority_wins
from brickyard.operators.joins import pairs_within_group
from brickyard.operators.numbering import seeded_positions
from brickyard.operators.ranking import desc_flag, pick_first
from brickyard.session import checkpoint_root
from brickyard.sources.extracts import read_extract

STATS = ["intelligence", "strength", "speed", "durability", "power", "combat"]
FLAGS = ["flight", "peak_human_condition", "mind_control"]
HERO_COLUMNS = ["name", "alignment", *STATS, "total", "height", *FLAGS]

SEED, TEAM_SIZE, GROUPS = 42, 5, 4


def consolidate_heroes(heroes: DataFrame) -> DataFrame:
    """One clean row per name: missing or negative values become 0, false or ''."""
    cleaned = heroes.select(
        "name", F.coalesce("alignment", F.lit("")).alias("alignment"),
        *[clamp_non_negative(c).cast("int").alias(c) for c in STATS],
        clamp_non_negative("height").cast("double").alias("height"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FLAGS])
    cleaned = cleaned.withColumn("total", sum((F.col(c) for c in STATS[1:]), F.col(STATS[0])))
    order = [-F.col("total"), *[-F.col(c) for c in STATS], -F.col("height"),
             *[k for c in FLAGS for k in desc_flag(c)[1:]], F.col("alignment")]
    return pick_first(cleaned, ["name"], order, HERO_COLUMNS[1:]).select(*HERO_COLUMNS)


def draw_teams(heroes: DataFrame, seed: int = SEED, size: int = TEAM_SIZE) -> DataFrame:
    """Disjoint teams of exactly ``size`` in a seeded order; the remainder sits out."""
    names = heroes.select("name").distinct()
    placed = seeded_positions(names, seeded_digest(seed, "name"), "name", total_col="__total")
    full = F.floor(F.col("__total") / size) * size
    return (placed.filter(F.col("position") < full)
            .select((F.col("position") / size).cast("int").alias("team_id"), "name"))


def _members(heroes: DataFrame, teams: DataFrame) -> DataFrame:
    return teams.join(heroes, "name")


def name_teams(heroes: DataFrame, teams: DataFrame) -> DataFrame:
    """``Team: <name>`` after the member with the highest total (ties: first name)."""
    best = pick_first(_members(heroes, teams), ["team_id"], [-F.col("total"), F.col("name")], ["name"])
    return best.select("team_id", F.concat(F.lit("Team: "), F.col("name")).alias("team_name"))


def _take_best(pool: Column, score) -> Column:
    """Name of the member with the highest ``score`` (ties: first name) in ``pool``."""
    keyed = F.transform(pool, lambda m: F.struct((-score(m)).alias("k"), m["name"].alias("name")))
    return F.element_at(F.sort_array(keyed), 1)["name"]


def _not_named(picked: Column):
    return lambda m: m["name"] != picked


def assign_roles(heroes: DataFrame, teams: DataFrame) -> DataFrame:
    """Leader, tank, damage and two others, picked greedily without replacement."""
    roster = _members(heroes, teams).groupBy("team_id").agg(
        F.collect_list(F.struct("name", *STATS)).alias("pool"))
    picks = [("leader", lambda m: m["intelligence"]),
             ("tank", lambda m: m["strength"] + m["durability"]),
             ("damage", lambda m: m["speed"] + m["power"] + m["combat"])]
    for role, score in picks:
        roster = roster.withColumn(role, _take_best(F.col("pool"), score))
        roster = roster.withColumn("pool", F.filter("pool", _not_named(F.col(role))))
    rest = F.sort_array(F.transform("pool", lambda m: m["name"]))
    return roster.select("team_id", "leader", "tank", "damage",
                         F.element_at(rest, 1).alias("the_other_guy"),
                         F.element_at(rest, 2).alias("the_other_guy2"))


def _mean_of_top(values: Column, k: int) -> Column:
    top = F.slice(F.sort_array(values, asc=False), 1, k)
    return F.aggregate(top, F.lit(0.0), lambda acc, x: acc + x) / F.size(top)


def team_strength(heroes: DataFrame, teams: DataFrame) -> DataFrame:
    """Unrounded top-three means of speed and height, and member counts, per team."""
    return _members(heroes, teams).groupBy("team_id").agg(
        _mean_of_top(F.collect_list(F.col("speed").cast("double")), 3).alias("speed_top3"),
        _mean_of_top(F.collect_list("height"), 3).alias("height_top3"),
        F.count_if("flight").alias("flight_count"),
        F.count_if("peak_human_condition").alias("peak_human_count"),
        F.count_if("mind_control").alias("mind_control_count"),
        F.count_if(F.col("alignment") == "good").alias("good_count"))


def settled_strength(heroes: DataFrame, teams: DataFrame) -> DataFrame:
    """:func:`team_strength` written once to the shared checkpoint folder.

    The group stage, the group winners and every knockout round read the team
    strengths; checkpointing them computes the consolidation and member join once and
    gives the later steps a short plan. One row per team, a fifth of the heroes.
    """
    checkpoint_root(heroes.sparkSession)
    return team_strength(heroes, teams).checkpoint(eager=True)


def team_scorecard(heroes: DataFrame, teams: DataFrame) -> DataFrame:
    """Team scores with the top-three means rounded to one decimal."""
    return team_strength(heroes, teams).select(
        "team_id", F.round("speed_top3", 1).alias("top_average_speed"),
        F.round("height_top3", 1).alias("top_average_height"),
        "flight_count", "peak_human_count", "mind_control_count", "good_count")


def draw_groups(teams: DataFrame, seed: int = SEED, groups: int = GROUPS) -> DataFrame:
    """Teams dealt into ``groups`` groups in a seeded order; sizes differ by at most one."""
    ids = teams.select("team_id").distinct()
    placed = seeded_positions(ids, seeded_digest(seed, "team_id"), "team_id")
    return placed.select("team_id", (F.col("position") % groups).cast("int").alias("group_id"))


_CRITERIA = ["speed_top3", "height_top3", "flight_count"]


def _first_side_takes(a: str, b: str, criterion: str) -> Column:
    """Whether side ``a`` takes a criterion: higher value, else the tie-breaks, else ``a``."""
    def c(side, col):
        return F.col(f"{side}{col}")
    tie_to_a = (c(a, "peak_human_count") > c(b, "peak_human_count")) | (
        (c(a, "peak_human_count") == c(b, "peak_human_count"))
        & (c(a, "good_count") >= c(b, "good_count")))
    return (c(a, criterion) > c(b, criterion)) | ((c(a, criterion) == c(b, criterion)) & tie_to_a)


def _score(pairs: DataFrame) -> DataFrame:
    points_a = sum((_first_side_takes("a_", "b_", k).cast("int") for k in _CRITERIA), F.lit(0))
    return (pairs.withColumn("points_a", points_a.cast("int"))
            .withColumn("points_b", (F.lit(3) - F.col("points_a")).cast("int"))
            .withColumn("winner", F.when(F.col("points_a") > F.col("points_b"), F.col("a_team_id"))
                        .otherwise(F.col("b_team_id"))))


def group_matches(strength: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair of teams in a group plays once; three criteria, one point each."""
    entrants = strength.join(groups, "team_id")
    played = _score(pairs_within_group(entrants, "group_id", "team_id"))
    return played.select("group_id", F.col("a_team_id").alias("team_a"),
                         F.col("b_team_id").alias("team_b"), "points_a", "points_b", "winner")


def group_standings(strength: DataFrame, groups: DataFrame) -> DataFrame:
    """Wins per drawn team, zero included; equal to counting :func:`group_matches`, without playing them.

    On each criterion the teams of a group stand in one order: value, then the tie-breaks,
    then the lower id. A team wins a match if it is ahead on two criteria.
    """
    orders = [[-F.col(c), -F.col("peak_human_count"), -F.col("good_count")] for c in _CRITERIA]
    return (majority_wins(strength.join(groups, "team_id"), "group_id", "team_id", orders)
            .select("team_id", "group_id", "wins"))


def group_winners(standings: DataFrame, strength: DataFrame) -> DataFrame:
    """Most wins, then more mind-control members, then the lowest team id."""
    ranked = standings.join(strength.select("team_id", "mind_control_count"), "team_id")
    return pick_first(ranked, ["group_id"],
                      [-F.col("wins"), -F.col("mind_control_count"), F.col("team_id")],
                      ["team_id", "wins"]).select("group_id", "team_id", "wins")


def seeded_playoff(winners: DataFrame, strength: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Knockout rounds, seed i against seed n+1-i, until one champion remains.

    The entrants are the group winners, at most ``groups`` rows, so seeding them with a
    global window is bounded by that parameter.
    """
    if groups < 2 or groups & (groups - 1):
        raise ValueError("the group count must be a power of two")
    seeded = (winners.join(strength, "team_id")
              .withColumn("seed", F.row_number().over(Window.orderBy(
                  F.col("wins").desc(), F.col("mind_control_count").desc(), F.col("team_id"))))
              .withColumn("entrants", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
              .filter(F.col("entrants") == groups).drop("entrants"))
    checkpoint_root(winners.sparkSession)                  # survivors are kept, so plans do not double
    keep = ["team_id", "seed", *[c for c in strength.columns if c != "team_id"]]
    current = seeded.select(*keep)
    rounds = []
    for r in range(1, int(math.log2(groups)) + 1):
        n = groups >> (r - 1)
        better = current.filter(F.col("seed") <= n // 2).select(*[F.col(c).alias("a_" + c) for c in keep])
        worse = current.filter(F.col("seed") > n // 2).select(*[F.col(c).alias("b_" + c) for c in keep])
        played = _score(better.join(worse, F.col("a_seed") == F.lit(n + 1) - F.col("b_seed")))
        rounds.append(played.select(F.lit(r).alias("round"), F.col("a_team_id").alias("team_a"),
                                    F.col("b_team_id").alias("team_b"), "winner"))
        current = (played.select(F.col("winner").alias("team_id"), F.col("a_seed").alias("seed"))
                   .join(strength, "team_id").select(*keep).checkpoint())
    out = rounds[0]
    for extra in rounds[1:]:
        out = out.unionByName(extra)
    return out


def hero_tournament(heroes_raw: DataFrame, seed: int = SEED, size: int = TEAM_SIZE,
                    groups: int = GROUPS) -> DataFrame:
    """The champion's ``team_id`` and ``team_name``; empty with fewer than ``groups`` teams."""
    heroes = consolidate_heroes(heroes_raw)
    teams = draw_teams(heroes, seed, size)
    strength = settled_strength(heroes, teams)
    drawn = draw_groups(teams, seed, groups)
    standings = group_standings(strength, drawn)
    playoff = seeded_playoff(group_winners(standings, strength), strength, groups)
    final_round = int(math.log2(groups))
    champion = playoff.filter(F.col("round") == final_round).select(F.col("winner").alias("team_id"))
    return champion.join(name_teams(heroes, teams), "team_id").select("team_id", "team_name")


# ---------------------------------------------------------------- jobs over extracts

def _heroes(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidate_heroes(read_extract(spark, base_dir, "heroes"))


def _stage(spark: SparkSession, base_dir: str):
    heroes = _heroes(spark, base_dir)
    teams = draw_teams(heroes)
    return heroes, teams


def consolidate_heroes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _heroes(spark, base_dir)


def draw_teams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return draw_teams(_heroes(spark, base_dir))


def name_teams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_teams(*_stage(spark, base_dir))


def assign_roles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign_roles(*_stage(spark, base_dir))


def team_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_scorecard(*_stage(spark, base_dir))


def draw_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    teams = _stage(spark, base_dir)[1]
    return draw_groups(teams)


def group_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    heroes, teams = _stage(spark, base_dir)
    return group_matches(team_strength(heroes, teams), draw_groups(teams))


def group_standings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    heroes, teams = _stage(spark, base_dir)
    drawn = draw_groups(teams)
    return group_standings(settled_strength(heroes, teams), drawn)


def group_winners_job(spark: SparkSession, base_dir: str) -> DataFrame:
    heroes, teams = _stage(spark, base_dir)
    strength, drawn = settled_strength(heroes, teams), draw_groups(teams)
    return group_winners(group_standings(strength, drawn), strength)


def seeded_playoff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    heroes, teams = _stage(spark, base_dir)
    strength, drawn = settled_strength(heroes, teams), draw_groups(teams)
    winners = group_winners(group_standings(strength, drawn), strength)
    return seeded_playoff(winners, strength)


def hero_tournament_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hero_tournament(read_extract(spark, base_dir, "heroes"))


def lowercase_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowercase_columns(read_extract(spark, base_dir, "heroes"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_clamp(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} < 0 THEN 0 ELSE {c} END AS {c}"


CONSOLIDATED_CTE = f"""consolidated AS (
  SELECT {', '.join(HERO_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY total DESC,
      {', '.join(c + ' DESC' for c in STATS)}, height DESC,
      {', '.join(c + ' DESC' for c in FLAGS)}, alignment) AS rn
    FROM (SELECT *, {' + '.join(STATS)} AS total FROM (
      SELECT name, coalesce(alignment, '') AS alignment, {', '.join(_sql_clamp(c) for c in STATS)},
        CASE WHEN height IS NULL OR isnan(height) OR height < 0 THEN 0.0 ELSE height END AS height,
        {', '.join(f'coalesce({c}, false) AS {c}' for c in FLAGS)}
      FROM heroes)))
  WHERE rn = 1)"""

TEAMS_CTE = f"""teams AS (
  SELECT CAST(pos // {TEAM_SIZE} AS INT) AS team_id, name FROM (
    SELECT name, row_number() OVER (ORDER BY md5('{SEED}:' || name), name) - 1 AS pos,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT name FROM heroes))
  WHERE pos < (n // {TEAM_SIZE}) * {TEAM_SIZE})"""

MEMBERS_CTE = "members AS (SELECT t.team_id, c.* FROM teams t JOIN consolidated c USING (name))"

STRENGTH_CTE = """strength AS (
  SELECT team_id,
    avg(CASE WHEN rs <= 3 THEN CAST(speed AS DOUBLE) END) AS speed_top3,
    avg(CASE WHEN rh <= 3 THEN height END) AS height_top3,
    count(*) FILTER (WHERE flight) AS flight_count,
    count(*) FILTER (WHERE peak_human_condition) AS peak_human_count,
    count(*) FILTER (WHERE mind_control) AS mind_control_count,
    count(*) FILTER (WHERE alignment = 'good') AS good_count
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY speed DESC) AS rs,
               row_number() OVER (PARTITION BY team_id ORDER BY height DESC) AS rh FROM members)
  GROUP BY team_id)"""

DRAWN_CTE = f"""drawn AS (
  SELECT team_id, CAST((row_number() OVER (ORDER BY md5('{SEED}:' || CAST(team_id AS VARCHAR)),
                        team_id) - 1) % {GROUPS} AS INT) AS group_id
  FROM (SELECT DISTINCT team_id FROM teams))"""


def _sql_takes(a: str, b: str, k: str) -> str:
    tie = (f"({a}.peak_human_count > {b}.peak_human_count OR ({a}.peak_human_count = "
           f"{b}.peak_human_count AND {a}.good_count >= {b}.good_count))")
    return f"(CASE WHEN {a}.{k} > {b}.{k} OR ({a}.{k} = {b}.{k} AND {tie}) THEN 1 ELSE 0 END)"


def _sql_points(a: str, b: str) -> str:
    return " + ".join(_sql_takes(a, b, k) for k in _CRITERIA)


MATCHES_CTE = f"""entrants AS (SELECT * FROM strength JOIN drawn USING (team_id)),
pairs AS (
  SELECT a.group_id, a.team_id AS team_a, b.team_id AS team_b, {_sql_points('a', 'b')} AS pa
  FROM entrants a JOIN entrants b ON a.group_id = b.group_id AND a.team_id < b.team_id),
matches AS (
  SELECT group_id, team_a, team_b, CAST(pa AS INT) AS points_a, CAST(3 - pa AS INT) AS points_b,
         CASE WHEN pa > 3 - pa THEN team_a ELSE team_b END AS winner FROM pairs)"""

STANDINGS_CTE = """standings AS (
  SELECT d.team_id, d.group_id, coalesce(w.wins, 0) AS wins
  FROM drawn d LEFT JOIN (SELECT winner AS team_id, count(*) AS wins FROM matches GROUP BY winner) w
  USING (team_id))"""

WINNERS_CTE = """winners AS (
  SELECT group_id, team_id, wins FROM (
    SELECT s.group_id, s.team_id, s.wins, row_number() OVER (PARTITION BY s.group_id
      ORDER BY s.wins DESC, st.mind_control_count DESC, s.team_id) AS rn
    FROM standings s JOIN strength st USING (team_id))
  WHERE rn = 1)"""

PLAYOFF_CTE = f"""seeds AS (
  SELECT w.team_id, row_number() OVER (ORDER BY w.wins DESC, st.mind_control_count DESC,
         w.team_id) AS seed, count(*) OVER () AS n
  FROM winners w JOIN strength st USING (team_id)),
semi_final AS (
  SELECT 1 AS round, a.team_id AS team_a, b.team_id AS team_b, a.seed,
         CASE WHEN {_sql_points('sa', 'sb')} >= 2 THEN a.team_id ELSE b.team_id END AS winner
  FROM seeds a JOIN seeds b ON a.seed + b.seed = 5 AND a.seed < b.seed
  JOIN strength sa ON sa.team_id = a.team_id JOIN strength sb ON sb.team_id = b.team_id
  WHERE a.n = 4),
final_match AS (
  SELECT 2 AS round, a.winner AS team_a, b.winner AS team_b, 1 AS seed,
         CASE WHEN {_sql_points('sa', 'sb')} >= 2 THEN a.winner ELSE b.winner END AS winner
  FROM semi_final a JOIN semi_final b ON a.seed = 1 AND b.seed = 2
  JOIN strength sa ON sa.team_id = a.winner JOIN strength sb ON sb.team_id = b.winner),
playoff AS (SELECT round, team_a, team_b, winner FROM semi_final
            UNION ALL SELECT round, team_a, team_b, winner FROM final_match)"""

NAMES_CTE = """team_names AS (
  SELECT team_id, 'Team: ' || name AS team_name FROM (
    SELECT team_id, name, row_number() OVER (PARTITION BY team_id ORDER BY total DESC, name) AS rn
    FROM members) WHERE rn = 1)"""

_BASE = f"WITH {CONSOLIDATED_CTE}, {TEAMS_CTE}, {MEMBERS_CTE}"
_STAGE = f"{_BASE}, {STRENGTH_CTE}, {DRAWN_CTE}, {MATCHES_CTE}, {STANDINGS_CTE}, {WINNERS_CTE}"

CONSOLIDATE_HEROES_SQL = f"WITH {CONSOLIDATED_CTE} SELECT * FROM consolidated"
DRAW_TEAMS_SQL = f"WITH {TEAMS_CTE} SELECT team_id, name FROM teams"
NAME_TEAMS_SQL = f"{_BASE}, {NAMES_CTE} SELECT team_id, team_name FROM team_names"


def _sql_pick(source: str, order: str, alias: str) -> str:
    return (f"(SELECT team_id, name AS {alias} FROM (SELECT team_id, name, row_number() OVER "
            f"(PARTITION BY team_id ORDER BY {order}, name) AS rn FROM {source}) WHERE rn = 1)")


ASSIGN_ROLES_SQL = f"""{_BASE},
l AS {_sql_pick('members', 'intelligence DESC', 'leader')},
r1 AS (SELECT m.* FROM members m JOIN l USING (team_id) WHERE m.name <> l.leader),
tk AS {_sql_pick('r1', '(strength + durability) DESC', 'tank')},
r2 AS (SELECT r1.* FROM r1 JOIN tk USING (team_id) WHERE r1.name <> tk.tank),
dm AS {_sql_pick('r2', '(speed + power + combat) DESC', 'damage')},
r3 AS (SELECT r2.* FROM r2 JOIN dm USING (team_id) WHERE r2.name <> dm.damage),
o AS (SELECT team_id, min(name) AS o1, max(name) AS o2 FROM r3 GROUP BY team_id)
SELECT team_id, leader, tank, damage, o1 AS the_other_guy, o2 AS the_other_guy2
FROM l JOIN tk USING (team_id) JOIN dm USING (team_id) JOIN o USING (team_id)"""

TEAM_SCORECARD_SQL = f"""{_BASE}, {STRENGTH_CTE}
SELECT team_id, round(speed_top3, 1) AS top_average_speed, round(height_top3, 1) AS top_average_height,
       flight_count, peak_human_count, mind_control_count, good_count FROM strength"""

DRAW_GROUPS_SQL = f"WITH {TEAMS_CTE}, {DRAWN_CTE} SELECT team_id, group_id FROM drawn"
GROUP_MATCHES_SQL = f"{_STAGE} SELECT * FROM matches"
GROUP_STANDINGS_SQL = f"{_STAGE} SELECT team_id, group_id, wins FROM standings"
GROUP_WINNERS_SQL = f"{_STAGE} SELECT group_id, team_id, wins FROM winners"
SEEDED_PLAYOFF_SQL = f"{_STAGE}, {PLAYOFF_CTE} SELECT round, team_a, team_b, winner FROM playoff"
HERO_TOURNAMENT_SQL = f"""{_STAGE}, {PLAYOFF_CTE}, {NAMES_CTE}
SELECT p.winner AS team_id, n.team_name FROM playoff p JOIN team_names n ON n.team_id = p.winner
WHERE p.round = 2"""
LOWERCASE_COLUMNS_SQL = "SELECT * FROM heroes"
