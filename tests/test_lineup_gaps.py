"""Line-up gaps against trying every choice of members."""

import random
from itertools import combinations

from brickyard.plans import catalogue, lineup_gaps as lg


def obeys(members, rules):
    tags = [any(m[f] for m in members) for f in range(5)]
    return ("genres" not in rules or not (tags[1] and tags[2] or tags[3] and tags[4])) and ("energetic" not in rules or tags[0])


def possible(lineups, pool, size):
    """Whether all line-ups, each a headliner and its rules, can be filled from the pool at once."""
    if not lineups:
        return True
    (head, rules), rest = lineups[0], lineups[1:]
    for chosen in combinations(range(len(pool)), size - 1):
        if obeys([head, *[pool[c] for c in chosen]], rules):
            if possible(rest, [a for k, a in enumerate(pool) if k not in chosen], size):
                return True
    return False


def by_trial(heads, pool, lineups, size):
    stopped, complete = {}, []
    for n in range(1, lineups + 1):
        if n not in heads:
            stopped[n] = "favourite"
            continue
        for k, rule in enumerate(("members", "genres", "energetic")):
            if not possible([*complete, (heads[n], ("members", "genres", "energetic")[:k + 1])], pool, size):
                stopped[n] = rule
                break
        else:
            complete.append((heads[n], ("genres", "energetic")))
    return stopped


def test_equals_trying_all_members():
    draw, seen = random.Random(7), set()
    for _ in range(400):
        def act():
            return tuple(draw.random() < p for p in (0.3, 0.4, 0.4, 0.3, 0.3))
        pool = [act() for _ in range(draw.randrange(8))]
        heads = {n: act() for n in range(1, draw.choice([2, 4, 4, 4]))}
        want = by_trial(heads, pool, 3, 3)
        assert lg.stopping_rules(heads, {a: pool.count(a) for a in pool}, 3, 3) == want
        seen |= set(want.values())
    assert seen == {"favourite", "members", "genres", "energetic"}


def test_seven_full_lineups_and_a_catalogue_too_small(spark, small_dir):
    # Made-up catalogue with acts of every kind.
    tags = ["k-pop", "rock", "thrash metal", "rap", "pop", "Indie Rock; K-Pop", "metal; dance"]
    names = [f"x{i:02d}" for i in range(70)]
    profiles = catalogue.genre_profile(spark.createDataFrame(
        [(n, "GE", tags[i % 7]) for i, n in enumerate(names)], "artist_name string, country string, tags string"))
    eligibility = spark.createDataFrame([(n, True, i % 4 == 0) for i, n in enumerate(names)],
                                        "artist_name string, eligible boolean, energetic boolean")
    favourites = spark.createDataFrame([(r, names[r * 3], f"Main Stage - {names[r * 3]}") for r in range(1, 8)],
                                       "rank int, artist_name string, stage_label string")
    assert lg.festival_lineup_gaps(eligibility, favourites, profiles).count() == 0
    few = lg.festival_lineup_gaps(eligibility.where("artist_name < 'x20'"), favourites.where("rank < 6"), profiles).collect()
    assert [(r.lineup, r.rule) for r in few] == [(3, "members"), (4, "members"), (5, "members"), (6, "favourite"), (7, "favourite")]
    assert few[0].stage_label == "Main Stage - x09" and few[4].stage_label is None
    assert [r.lineup for r in lg.festival_lineup_gaps_job(spark, small_dir).collect()] == list(range(1, 8))
