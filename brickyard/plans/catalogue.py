"""Festival catalogue: clean artist profiles, find eligible and favourite acts,
audit line-ups against the festival rules, and plan line-ups with set lists.

Scale notes
-----------
* Song measures are summed per credited artist before joining to profiles, so the
  join sees one row per artist however many songs a prolific artist has.
* Set-list picks are ``min(struct(...))`` aggregates (combined map-side); the second
  longest song is a second aggregate over the songs minus each artist's longest.
* Line-up planning takes a short list from a distributed top-k per kind of act; its
  length follows from the number and size of the line-ups, not from the artists.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from brickyard.functions import leading_part, seeded_digest
from brickyard.operators.ranking import top_k_per_group
from brickyard.operators.numbering import seeded_positions
from brickyard.sources.extracts import read_extract

ARTIST_SEPARATOR = "; "
MIN_DANCEABILITY, MIN_ENERGY = 30.0, 100.0
STAGE_PREFIX = "Main Stage - "

# Genre families that must not share a line-up: (one side, other side).
FORBIDDEN_MIXES = [
    (["k-pop"], ["rock", "metal", "punk", "classic rock"]),
    (["thrash metal"], ["indie rock", "rap"]),
]


def primary_artist(songs: DataFrame, separator: str = ARTIST_SEPARATOR) -> DataFrame:
    """``track_id`` and the main (first listed) artist, trimmed."""
    return songs.select("track_id", _primary(separator).alias("primary_artist"))


def _primary(separator: str) -> Column:
    first = F.substring_index(F.col("artists"), separator, 1)
    return F.regexp_replace(first, r"^\s+|\s+$", "")


def drop_homonyms(artists: DataFrame) -> DataFrame:
    """Rows of names held by a single identity (name plus country), exact repeats collapsed."""
    identities = artists.groupBy("artist_name").agg(
        F.min("country").alias("lo"), F.max("country").alias("hi"),
        F.count("country").alias("known"), F.count(F.lit(1)).alias("rows"))
    single = identities.filter(
        (F.col("lo") == F.col("hi")) & (F.col("known") == F.col("rows"))
        | (F.col("known") == 0)).select("artist_name")
    return artists.join(single, "artist_name", "left_semi").distinct()


def artist_eligibility(songs: DataFrame, kept: DataFrame,
                       separator: str = ARTIST_SEPARATOR) -> DataFrame:
    """Summed danceability and energy per kept artist, with the two thresholds."""
    sums = (songs.select(_primary(separator).alias("artist_name"), "danceability", "energy")
            .groupBy("artist_name")
            .agg(F.sum("danceability").alias("d"), F.sum("energy").alias("e")))
    names = kept.select("artist_name").distinct()
    out = names.join(sums, "artist_name", "left").select(
        "artist_name", F.coalesce("d", F.lit(0.0)).alias("total_danceability"),
        F.coalesce("e", F.lit(0.0)).alias("total_energy"))
    return out.select("*", (F.col("total_danceability") >= MIN_DANCEABILITY).alias("eligible"),
                      (F.col("total_energy") > MIN_ENERGY).alias("energetic"))


def fan_favourites(eligibility: DataFrame, kept: DataFrame, k: int = 7) -> DataFrame:
    """Top ``k`` eligible artists by scrobbles per listener, labelled for the main stage."""
    reach = kept.groupBy("artist_name").agg(F.max("listeners_lastfm").alias("listeners"),
                                           F.max("scrobbles_lastfm").alias("scrobbles"))
    ratio = F.when(F.col("listeners") != 0, F.col("scrobbles") / F.col("listeners"))
    scored = (eligibility.filter("eligible").select("artist_name").join(reach, "artist_name")
              .select("artist_name", ratio.alias("ratio")).filter(F.col("ratio").isNotNull()))
    top = scored.orderBy(F.col("ratio").desc(), "artist_name").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("ratio").desc(), "artist_name"))
    return top.select(rank.cast("int").alias("rank"), "artist_name", "ratio",
                      F.concat(F.lit(STAGE_PREFIX), F.col("artist_name")).alias("stage_label"))


def _best(measure: str, carry: str) -> Column:
    key = F.struct(F.col(measure).isNull().alias("n"), (-F.col(measure)).alias("v"),
                   F.col("track_id").alias("t"), F.col(carry).alias("c"))
    return F.min(key)["c"]


def set_lists(songs: DataFrame, eligibility: DataFrame,
              separator: str = ARTIST_SEPARATOR) -> DataFrame:
    """Most popular, loudest and second-longest non-explicit song per eligible artist."""
    eligible = eligibility.filter("eligible").select("artist_name")
    candidates = (songs.filter(F.col("explicit") == F.lit(False))
                  .select(_primary(separator).alias("artist_name"), "track_id", "name",
                          "popularity", "loudness", "duration_ms")
                  .join(eligible, "artist_name", "left_semi"))
    firsts = candidates.groupBy("artist_name").agg(
        _best("popularity", "name").alias("most_popular_song"),
        _best("loudness", "name").alias("loudest_song"),
        _best("duration_ms", "track_id").alias("longest_track"))
    rest = candidates.join(firsts.select("artist_name", "longest_track"), "artist_name").filter(
        F.col("track_id") != F.col("longest_track"))
    second = rest.groupBy("artist_name").agg(_best("duration_ms", "name").alias("longest_song"))
    return (eligible.join(firsts, "artist_name", "left").join(second, "artist_name", "left")
            .select("artist_name", "most_popular_song", "loudest_song", "longest_song"))


# ---------------------------------------------------------------- line-ups

def genre_profile(kept: DataFrame) -> DataFrame:
    """Per artist name: lower-cased genre tags and one flag per forbidden-mix side."""
    tags = F.transform(F.split(F.lower(F.coalesce("tags", F.lit(""))), ";"), lambda t: F.trim(t))
    per_row = kept.select("artist_name", tags.alias("genres"))
    grouped = per_row.groupBy("artist_name").agg(F.array_distinct(F.flatten(F.collect_list("genres"))).alias("genres"))
    flags = {}
    for i, (left, right) in enumerate(FORBIDDEN_MIXES):
        flags[f"mix{i}_a"] = F.arrays_overlap("genres", F.array(*[F.lit(g) for g in left]))
        flags[f"mix{i}_b"] = F.arrays_overlap("genres", F.array(*[F.lit(g) for g in right]))
    return grouped.withColumns(flags)


def audit_lineups(lineups: DataFrame, eligibility: DataFrame, favourites: DataFrame,
                  profiles: DataFrame, size: int = 7) -> DataFrame:
    """One row per broken rule per line-up: ``(lineup_id, rule, detail)``.

    Rules: exactly ``size`` members, exactly one fan favourite, at least one energetic
    act, and none of the forbidden genre mixes.
    """
    members = (lineups.join(eligibility.select("artist_name", "energetic"), "artist_name", "left")
               .join(favourites.select("artist_name", F.lit(True).alias("favourite")), "artist_name", "left")
               .join(profiles.drop("genres"), "artist_name", "left"))
    aggs = [F.count(F.lit(1)).alias("members"), F.count_if(F.col("favourite")).alias("favourites"),
            F.count_if(F.col("energetic")).alias("energetic_acts")]
    for i in range(len(FORBIDDEN_MIXES)):
        aggs += [F.bool_or(F.coalesce(F.col(f"mix{i}_a"), F.lit(False))).alias(f"has{i}_a"),
                 F.bool_or(F.coalesce(F.col(f"mix{i}_b"), F.lit(False))).alias(f"has{i}_b")]
    per = members.groupBy("lineup_id").agg(*aggs)
    checks = [
        ("size", F.col("members") != size, F.concat(F.lit("members: "), F.col("members").cast("string"))),
        ("one_favourite", F.col("favourites") != 1,
         F.concat(F.lit("favourites: "), F.col("favourites").cast("string"))),
        ("energetic_act", F.col("energetic_acts") < 1, F.lit("no energetic act")),
    ]
    for i, (left, right) in enumerate(FORBIDDEN_MIXES):
        checks.append((f"genre_mix_{i + 1}", F.col(f"has{i}_a") & F.col(f"has{i}_b"),
                       F.lit(f"{'/'.join(left)} with {'/'.join(right)}")))
    found = F.array(*[F.when(bad, F.struct(F.lit(rule).alias("rule"), detail.alias("detail")))
                      for rule, bad, detail in checks])
    return (per.select("lineup_id", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("v"))
            .select("lineup_id", "v.rule", "v.detail"))


def seeded_lineups(eligibility: DataFrame, size: int = 7, seed: int = 42) -> DataFrame:
    """All eligible artists dealt into line-ups of ``size`` in seeded order, before any rule is checked.

    The last line-up may be short.
    """
    eligible = eligibility.filter("eligible").select("artist_name")
    placed = seeded_positions(eligible, seeded_digest(seed, "artist_name"), "artist_name")
    return placed.select("artist_name", F.floor(F.col("position") / size).cast("int").alias("lineup_id"))


def plan_lineups(eligibility: DataFrame, favourites: DataFrame, profiles: DataFrame,
                 size: int = 7, seed: int = 42) -> DataFrame:
    """Line-ups headed by each fan favourite, filled with compatible eligible acts.

    Acts that agree in energy and genre flags are interchangeable, so the first
    ``size`` acts per favourite of each such kind, in seeded order, are enough to seat
    every line-up. Only that short list leaves Spark; its length depends on the
    parameters, not on the data. Acts are used once.
    """
    spark = eligibility.sparkSession
    flags = [f"mix{i}_{side}" for i in range(len(FORBIDDEN_MIXES)) for side in "ab"]
    acts = (eligibility.filter("eligible").join(profiles, "artist_name", "left")
            .select("artist_name", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ["energetic", *flags]]))
    heads = [r.asDict() for r in favourites.select("rank", "artist_name").join(acts, "artist_name").collect()]
    if not heads:
        return spark.createDataFrame([], "lineup_id int, artist_name string")
    order = [seeded_digest(seed, "artist_name"), F.col("artist_name")]
    others = acts.join(favourites.select("artist_name"), "artist_name", "left_anti")
    short_list = top_k_per_group(others, ["energetic", *flags], order, len(heads) * size)
    pool = [r.asDict() for r in short_list.orderBy(*order).collect()]
    return spark.createDataFrame(_seat_acts(sorted(heads, key=lambda h: h["rank"]), pool, size),
                                 "lineup_id int, artist_name string")


def _seat_acts(heads: list[dict], pool: list[dict], size: int) -> list[tuple[int, str]]:
    """Seat acts so that as many places as possible are taken, energetic acts first.

    Each line-up bars one side of every forbidden mix: the side its headliner rules out,
    or else the one that leaves fewer places empty.
    """
    options = [list(product(*[[side for side, other in ("ab", "ba") if head[f"mix{i}_{other}"]] or ["a", "b"]
                              for i in range(len(FORBIDDEN_MIXES))])) for head in heads]
    places = [(n, True) for n, head in enumerate(heads) if not head["energetic"]]
    places += [(n, False) for n, head in enumerate(heads) for _ in range(size - 1 - (not head["energetic"]))]
    barred = [choice[0] for choice in options]
    seated = _match(places, pool, barred)
    for n, choices in enumerate(options):
        for choice in choices[1:]:
            if len(seated) == len(places):
                break
            trial = [*barred[:n], choice, *barred[n + 1:]]
            found = _match(places, pool, trial)
            if len(found) > len(seated):
                barred, seated = trial, found
    return ([(h["rank"], h["artist_name"]) for h in heads]
            + [(heads[places[p][0]]["rank"], pool[a]["artist_name"]) for a, p in seated.items()])


def _match(places: list[tuple[int, bool]], pool: list[dict], barred: list[tuple[str, ...]]) -> dict[int, int]:
    """A largest assignment of acts to places, found by augmenting paths: act -> place."""
    holder: dict[int, int] = {}

    def fits(place: int, act: int) -> bool:
        lineup, energetic = places[place]
        return ((pool[act]["energetic"] or not energetic)
                and not any(pool[act][f"mix{i}_{side}"] for i, side in enumerate(barred[lineup])))

    def seat(place: int, tried: set[int]) -> bool:
        suited = [a for a in range(len(pool)) if a not in tried and fits(place, a)]
        free = next((a for a in suited if a not in holder), None)
        if free is not None:
            holder[free] = place
            return True
        for act in suited:
            if act not in tried:
                tried.add(act)
                if seat(holder[act], tried):
                    holder[act] = place
                    return True
        return False

    for place in range(len(places)):
        seat(place, set())
    return holder


def festival_lineup_plan(artists: DataFrame, songs: DataFrame, lineups: int = 7,
                         size: int = 7, seed: int = 42) -> DataFrame:
    """Line-ups with each member's role and set list, and the rules its line-up breaks.

    ``broken_rules`` is empty for a valid line-up; it names what is missing where the
    catalogue has too few suitable acts.
    """
    kept = drop_homonyms(artists)
    eligibility = artist_eligibility(songs, kept)
    favourites = fan_favourites(eligibility, kept, lineups)
    profiles = genre_profile(kept)
    plan = plan_lineups(eligibility, favourites, profiles, size, seed)
    broken = (audit_lineups(plan, eligibility, favourites, profiles, size)
              .groupBy("lineup_id").agg(F.array_sort(F.collect_list("rule")).alias("rules")))
    songs_for = set_lists(songs, eligibility)
    return (plan.join(favourites.select("artist_name", "stage_label"), "artist_name", "left")
            .join(songs_for, "artist_name", "left").join(broken, "lineup_id", "left")
            .select("lineup_id", "artist_name", F.coalesce("stage_label", F.lit("")).alias("stage_label"),
                    "most_popular_song", "loudest_song", "longest_song",
                    F.array_join(F.coalesce("rules", F.array()), ", ").alias("broken_rules")))


# ---------------------------------------------------------------- jobs over extracts

def _inputs(spark: SparkSession, base_dir: str):
    artists = read_extract(spark, base_dir, "artists")
    songs = read_extract(spark, base_dir, "songs")
    kept = drop_homonyms(artists)
    return songs, kept, artist_eligibility(songs, kept)


def primary_artist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return primary_artist(read_extract(spark, base_dir, "songs"))


def drop_homonyms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_homonyms(read_extract(spark, base_dir, "artists"))


def artist_eligibility_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inputs(spark, base_dir)[2]


def fan_favourites_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, kept, eligibility = _inputs(spark, base_dir)
    return fan_favourites(eligibility, kept)


def set_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    songs, _, eligibility = _inputs(spark, base_dir)
    return set_lists(songs, eligibility)


def audit_lineups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit a seeded random deal of all eligible artists into line-ups of seven."""
    _, kept, eligibility = _inputs(spark, base_dir)
    favourites = fan_favourites(eligibility, kept)
    return audit_lineups(seeded_lineups(eligibility), eligibility, favourites, genre_profile(kept))


def festival_lineup_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return festival_lineup_plan(read_extract(spark, base_dir, "artists"),
                                read_extract(spark, base_dir, "songs"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_PRIMARY = "regexp_replace(split_part(artists, '; ', 1), '^\\s+|\\s+$', '', 'g')"

KEPT_CTE = """kept AS (
  SELECT DISTINCT * FROM artists WHERE artist_name IN (
    SELECT artist_name FROM artists GROUP BY artist_name
    HAVING count(DISTINCT coalesce(country, chr(0) || 'null')) = 1))"""

ELIGIBILITY_CTE = f"""sums AS (
  SELECT {_SQL_PRIMARY} AS artist_name, sum(danceability) AS d, sum(energy) AS e
  FROM songs GROUP BY 1),
eligibility AS (
  SELECT k.artist_name, coalesce(s.d, 0.0) AS total_danceability, coalesce(s.e, 0.0) AS total_energy,
         coalesce(s.d, 0.0) >= 30 AS eligible, coalesce(s.e, 0.0) > 100 AS energetic
  FROM (SELECT DISTINCT artist_name FROM kept) k LEFT JOIN sums s USING (artist_name))"""

PRIMARY_ARTIST_SQL = f"SELECT track_id, {_SQL_PRIMARY} AS primary_artist FROM songs"
DROP_HOMONYMS_SQL = f"WITH {KEPT_CTE} SELECT artist_name, country, tags, listeners_lastfm, scrobbles_lastfm FROM kept"
ARTIST_ELIGIBILITY_SQL = f"WITH {KEPT_CTE}, {ELIGIBILITY_CTE} SELECT * FROM eligibility"

FAN_FAVOURITES_SQL = f"""WITH {KEPT_CTE}, {ELIGIBILITY_CTE},
scored AS (
  SELECT e.artist_name, CASE WHEN max(k.listeners_lastfm) <> 0
         THEN max(k.scrobbles_lastfm) / max(k.listeners_lastfm) END AS ratio
  FROM eligibility e JOIN kept k USING (artist_name) WHERE e.eligible GROUP BY e.artist_name)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, artist_name) AS INT) AS rank, artist_name, ratio,
       'Main Stage - ' || artist_name AS stage_label
FROM scored WHERE ratio IS NOT NULL ORDER BY ratio DESC, artist_name LIMIT 7"""


def _sql_ranked(measure: str, alias: str) -> str:
    return (f"row_number() OVER (PARTITION BY artist_name ORDER BY {measure} DESC NULLS LAST, "
            f"track_id) AS {alias}")


SET_LISTS_SQL = f"""WITH {KEPT_CTE}, {ELIGIBILITY_CTE},
cand AS (
  SELECT {_SQL_PRIMARY} AS artist_name, track_id, name, popularity, loudness, duration_ms
  FROM songs WHERE explicit = false),
ranked AS (
  SELECT *, {_sql_ranked('popularity', 'rp')}, {_sql_ranked('loudness', 'rl')},
         {_sql_ranked('duration_ms', 'rd')} FROM cand)
SELECT e.artist_name,
  (SELECT name FROM ranked r WHERE r.artist_name = e.artist_name AND rp = 1) AS most_popular_song,
  (SELECT name FROM ranked r WHERE r.artist_name = e.artist_name AND rl = 1) AS loudest_song,
  (SELECT name FROM ranked r WHERE r.artist_name = e.artist_name AND rd = 2) AS longest_song
FROM eligibility e WHERE e.eligible"""
