"""Which movies share their fans, and what a viewer may like next.

Every viewer makes a pair of any two movies they like, so one who likes thousands makes
millions. Pairs of ordinary viewers are counted first. From these each movie gets a
similarity that its ten best partners reach at least. Very active viewers are then asked
only for pairs whose sizes still allow that similarity, and their lists are cut into
blocks, so that no task pairs a whole list.

A few likes make many pairs, and a like makes several points for recommendations. So
tasks are sized by the pairs and points that they make or add up, not by the bytes that
they read. Few viewers share any given pair, so pairs are added up only once they are dealt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from brickyard.operators.ranking import rank_in_group, top_k_per_group
from brickyard.session import checkpoint_root
from brickyard.sources.extracts import read_extract

MIN_RATING, MIN_COMMON, PARTNERS = 4.0, 5, 10
ACTIVE_LIKES = 300          # a viewer who likes more is very active; also the size of a block
TASK_ROWS = 2_000_000       # pairs or points that one task makes or holds
PAIR = ["movie_id_a", "movie_id_b", "fans_a", "fans_b"]


def fans(ratings: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """Each viewer and movie once where one of the viewer's ratings reaches ``min_rating``."""
    return ratings.where((F.col("rating") >= min_rating) & ~F.isnan("rating")).select("user_id", "movie_id").distinct()


def _tasks(spark: SparkSession, rows: int | None) -> int:
    """Tasks that make or hold ``rows`` rows together."""
    return max(spark.sparkContext.defaultParallelism, -(-(rows or 0) // TASK_ROWS))


def _pairs(likes: DataFrame, wanted: Column, tasks: int) -> DataFrame:
    """One row per viewer and pair of movies; ``likes`` has each viewer's number of ``likes``.

    A movie meets the others of its block, and those of each other block, in separate groups,
    which are dealt to ``tasks`` tasks.
    """
    group = ["user_id", "i", "j"]
    blocks = F.ceil(F.col("likes") / ACTIVE_LIKES).cast("int")
    own = F.pmod(F.xxhash64("movie_id"), F.col("blocks")).cast("int")
    dealt = (likes.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}))
    left, right = (dealt.select(*group, *[F.col(c).alias(f"{c}_{x}") for c in ("movie_id", "own", "fans", "least")])
                   .repartition(tasks, *group) for x in "ab")
    once = (F.col("movie_id_a") < F.col("movie_id_b")) & ((F.col("i") == F.col("j")) | (F.col("own_a") != F.col("own_b")))
    return left.join(right.hint("merge"), group).where(once & wanted).select(*PAIR, F.lit(1).cast("bigint").alias("common"))


def _added_up(pairs: DataFrame, tasks: int) -> DataFrame:
    """Each pair of movies once, with all its viewers; ``tasks`` tasks hold the pairs."""
    return pairs.repartition(tasks, "movie_id_a", "movie_id_b").groupBy(*PAIR).agg(F.sum("common").alias("common"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """One row per movie and partner, with their similarity."""
    similarity = F.col("common") / (F.col("fans_a") + F.col("fans_b") - F.col("common"))
    ways = F.array(*[F.struct(F.col(f"movie_id_{x}").alias("movie_id"), F.col(f"movie_id_{y}").alias("similar_movie_id"))
                     for x, y in ("ab", "ba")])
    return pairs.select(F.explode(ways).alias("way"), "common", similarity.alias("similarity")).select(
        "way.*", F.col("common").alias("common_fans"), "similarity")


def similar_movies(ratings: DataFrame, min_rating: float = MIN_RATING, min_common: int = MIN_COMMON,
                   k: int = PARTNERS) -> DataFrame:
    """The ``k`` movies whose fans overlap most with each movie's own.

    Similarity is the share of viewers who are fans of both movies among the fans of
    either. Partners share at least ``min_common`` fans. Equal similarities go by the
    smaller partner id.
    """
    checkpoint_root(ratings.sparkSession)
    liked = fans(ratings, min_rating).dropna().checkpoint()
    sizes = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_common)
    kept = liked.join(sizes, "movie_id")
    activity = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("likes"))
    likes = kept.join(activity, "user_id")
    is_active = F.col("likes") > ACTIVE_LIKES
    made = F.col("likes") * (F.col("likes") - 1) / 2
    n = activity.agg(F.sum(F.when(~is_active, made)).cast("long").alias("ordinary"),
                     F.sum(F.when(is_active, made)).cast("long").alias("active")).first()
    ordinary = likes.where(~is_active).withColumn("least", F.lit(0.0))
    tasks = _tasks(ratings.sparkSession, n.ordinary)
    counted = _added_up(_pairs(ordinary, F.lit(True), tasks), tasks).checkpoint()

    order = [F.desc("similarity"), F.col("similar_movie_id")]
    best = top_k_per_group(_both_ways(counted.where(F.col("common") >= min_common)), ["movie_id"], order, k)
    reached = (best.groupBy("movie_id").agg(F.min("similarity").alias("least"), F.count(F.lit(1)).alias("n"))
               .where(F.col("n") == k).drop("n"))
    active = likes.where(is_active).join(reached, "movie_id", "left").fillna(0.0, ["least"])
    # No similarity exceeds the smaller number of fans over the larger.
    possible = F.least("fans_a", "fans_b") / F.greatest("fans_a", "fans_b") >= F.least("least_a", "least_b")
    every = _added_up(counted.unionByName(_pairs(active, possible, _tasks(ratings.sparkSession, n.active))),
                      _tasks(ratings.sparkSession, (n.ordinary or 0) + (n.active or 0)))
    partners = _both_ways(every.where(F.col("common") >= min_common))
    ranked = rank_in_group(partners, ["movie_id"], order).where(F.col("rank") <= k)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "similar_movie_id", "common_fans", "similarity")


def recommend_movies(ratings: DataFrame, similar: DataFrame, min_rating: float = MIN_RATING, k: int = PARTNERS) -> DataFrame:
    """The first ``k`` movies for each viewer among those similar to what they like.

    Every liked movie gives points to its similar ones, most to the first. Movies that the
    viewer has rated in any way are left out. Equal points go by the smaller movie id.
    ``because_of`` counts the liked movies that gave points.
    """
    # One row per movie carries its partners, so a viewer's likes are joined before they multiply.
    partners = similar.groupBy("movie_id").agg(F.collect_list(F.struct(
        F.col("similar_movie_id").alias("movie_id"), (PARTNERS + 1 - F.col("rank")).cast("bigint").alias("points"))).alias("partners"))
    given = (fans(ratings, min_rating).join(partners, "movie_id").select("user_id", F.explode("partners").alias("given"))
             .select("user_id", "given.*", F.lit(False).alias("rated")))
    rated = ratings.select("user_id", "movie_id", F.lit(None).cast("bigint").alias("points"), F.lit(True).alias("rated"))
    # Points and ratings meet in one aggregation instead of a join that leaves rated movies out.
    tasks = _tasks(ratings.sparkSession, ratings.count() * (PARTNERS + 1))
    totals = (given.unionByName(rated).repartition(tasks, "user_id").groupBy("user_id", "movie_id")
              .agg(F.sum("points").alias("points"), F.count("points").alias("because_of"), F.bool_or("rated").alias("rated"))
              .where(~F.col("rated")))
    ranked = rank_in_group(totals, ["user_id"], [F.desc("points"), F.col("movie_id")]).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "points", "because_of")


def similar_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten similar movies for every movie in the ratings extract."""
    return similar_movies(read_extract(spark, base_dir, "ratings"))


def recommend_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten recommendations for every viewer in the ratings extract."""
    ratings = read_extract(spark, base_dir, "ratings")
    return recommend_movies(ratings, similar_movies(ratings))


SIMILAR_MOVIES_SQL = f"""
WITH fans AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= {MIN_RATING} AND NOT isnan(rating)),
sizes AS (SELECT movie_id, count(*) AS n FROM fans GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_fans
          FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          GROUP BY ALL HAVING count(*) >= {MIN_COMMON}),
scored AS (SELECT p.*, common_fans / (s.n + t.n - common_fans) AS similarity FROM pairs p
           JOIN sizes s USING (movie_id) JOIN sizes t ON t.movie_id = p.similar_movie_id)
SELECT movie_id, CAST(row_number() OVER best AS INT) AS rank, similar_movie_id, common_fans, similarity
FROM scored WINDOW best AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
QUALIFY row_number() OVER best <= {PARTNERS}"""

RECOMMEND_MOVIES_SQL = f"""
WITH similar_movies AS ({SIMILAR_MOVIES_SQL}),
likes AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= {MIN_RATING} AND NOT isnan(rating)),
points AS (SELECT user_id, similar_movie_id AS movie_id, CAST(sum({PARTNERS + 1} - rank) AS BIGINT) AS points, count(*) AS because_of
           FROM likes JOIN similar_movies USING (movie_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER best AS INT) AS rank, movie_id, points, because_of
FROM points ANTI JOIN ratings USING (user_id, movie_id)
WINDOW best AS (PARTITION BY user_id ORDER BY points DESC, movie_id)
QUALIFY row_number() OVER best <= {PARTNERS}"""
