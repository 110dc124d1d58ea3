"""Which festival line-ups cannot be completed, and the rule that stops each.

Whether line-ups can be filled depends only on how many acts of each kind there are: acts
that agree in energy and genre flags are interchangeable. Spark counts the kinds, of which
there are at most 32. Places of line-ups fall into kinds too, and all places can be taken
exactly if no set of place kinds needs more acts than suit any of them (Hall's theorem).
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession, functions as F

from brickyard.plans import catalogue

Act = tuple[bool, ...]      # energetic, then both sides of every forbidden mix
Place = tuple[bool, tuple[str, ...]]        # must the act be energetic, and the side of each mix that is barred
MIXES = len(catalogue.FORBIDDEN_MIXES)
FLAGS = ["energetic", *[f"mix{i}_{side}" for i in range(MIXES) for side in "ab"]]


def _suits(act: Act, place: Place) -> bool:
    energetic, barred = place
    return (act[0] or not energetic) and not any(act[1 + 2 * i + "ab".index(side)] for i, side in enumerate(barred))


def _can_fill(places: dict[Place, int], acts: dict[Act, int]) -> bool:
    return all(sum(places[p] for p in some) <= sum(n for act, n in acts.items() if any(_suits(act, p) for p in some))
               for size in range(1, len(places) + 1) for some in combinations(places, size))


def _seatings(head: Act, others: int) -> list[tuple[str, list[dict[Place, int]]]]:
    """Per rule the ways to lay out a line-up's places, each rule on top of those before it."""
    free = [()]
    # A line-up bars one side of every mix; a headliner with one side bars the other.
    barred = list(product(*["".join(s for s, own in zip("ab", head[1 + 2 * i:3 + 2 * i]) if not own) for i in range(MIXES)]))
    energetic = int(not head[0])
    return [("members", [{(False, b): others} for b in free]),
            ("genres", [{(False, b): others} for b in barred]),
            ("energetic", [{(False, b): others - energetic, (True, b): energetic} for b in barred])]


def stopping_rules(heads: dict[int, Act], acts: dict[Act, int], lineups: int, size: int) -> dict[int, str]:
    """The rule that stops each line-up that cannot be completed beside the earlier complete ones."""
    stopped, reachable = {}, {frozenset()}      # every way to lay out the places of the complete line-ups
    for lineup in range(1, lineups + 1):
        if lineup not in heads:
            stopped[lineup] = "favourite"
            continue
        for rule, ways in _seatings(heads[lineup], size - 1):
            sums = set()
            for taken, way in product(reachable, ways):
                places = dict(taken)
                for place, n in way.items():
                    places[place] = places.get(place, 0) + n
                sums.add(frozenset((p, n) for p, n in places.items() if n))
            found = {s for s in sums if _can_fill(dict(s), acts)}
            if not found:
                stopped[lineup] = rule
                break
        else:
            reachable = found
    return stopped


def festival_lineup_gaps(eligibility: DataFrame, favourites: DataFrame, profiles: DataFrame,
                         lineups: int = 7, size: int = 7) -> DataFrame:
    """One row per line-up that cannot be completed: ``lineup``, ``stage_label`` and ``rule``.

    Line-up n is led by the fan favourite of rank n. The rules, in order: ``favourite``,
    there is one; ``members``, other eligible acts fill the line-up, none a favourite or in
    another line-up; ``genres``, no forbidden mix; ``energetic``, at least one act is. A
    line-up is complete if it and all complete ones before it can obey every rule together.
    """
    acts = (eligibility.where("eligible").join(profiles.drop("genres"), "artist_name", "left")
            .select("artist_name", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FLAGS]))
    leading = favourites.where(F.col("rank") <= lineups).join(acts, "artist_name").select("rank", "stage_label", *FLAGS).collect()
    kinds = (acts.join(favourites.select("artist_name"), "artist_name", "left_anti")
             .groupBy(*FLAGS).agg(F.count(F.lit(1)).alias("n")).collect())
    stopped = stopping_rules({r["rank"]: tuple(r[c] for c in FLAGS) for r in leading},
                             {tuple(r[c] for c in FLAGS): r["n"] for r in kinds}, lineups, size)
    labels = {r["rank"]: r["stage_label"] for r in leading}
    return eligibility.sparkSession.createDataFrame([(n, labels.get(n), rule) for n, rule in stopped.items()],
                                                    "lineup int, stage_label string, rule string")


def festival_lineup_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, kept, eligibility = catalogue._inputs(spark, base_dir)
    return festival_lineup_gaps(eligibility, catalogue.fan_favourites(eligibility, kept), catalogue.genre_profile(kept))
