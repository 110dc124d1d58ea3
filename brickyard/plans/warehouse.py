"""Movie ratings warehouse: curate four text extracts and answer six questions.

Scale notes
-----------
* Ratings are the fact table and one movie may hold a tenth of them. Every question
  that joins ratings to movies first aggregates ratings per ``movie_id`` (combined
  map-side, so a hot movie costs nothing extra) and joins the small per-movie result.
* The genre dictionary is numbered with the two-phase :func:`number_rows`, never a
  single-task window; genre lookups broadcast the dictionary only after counting it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from brickyard.functions import (
    clean_title, parse_int_text, parse_mdy_date, parse_mdy_timestamp, title_year)
from brickyard.operators.numbering import number_rows
from brickyard.session import checkpoint_root
from brickyard.sources.catalog import create_database, publish_table, table_row_counts
from brickyard.sources.extracts import read_extract

NO_GENRES = "(no genres listed)"


# ---------------------------------------------------------------- curation

def curate_viewers(viewers: DataFrame) -> DataFrame:
    """Typed users: parsed birth and registration dates plus the registration year."""
    reg = parse_mdy_date(F.col("registration_date"))
    return viewers.select(
        "user_id", "first_name", "last_name",
        parse_mdy_date(F.col("birth_date")).alias("birth_date"),
        "country", reg.alias("registration_date"),
        F.year(reg).alias("registration_year"))


def curate_ratings(ratings: DataFrame) -> DataFrame:
    """Typed ratings; the rating time is parsed, bad text becomes NULL."""
    return ratings.select("user_id", "movie_id", "rating",
                          parse_mdy_timestamp(F.col("created_at")).alias("created_at"))


def genre_dictionary(movies: DataFrame) -> DataFrame:
    """Distinct genre names numbered 1..n in code-point order; ``(no genres listed)``
    becomes one NULL-named row numbered last."""
    piece = F.explode(F.split(F.col("genres"), r"\|")).alias("piece")
    names = (movies.select(piece)
             .select(F.when(F.col("piece") != NO_GENRES, F.col("piece")).alias("name"))
             .distinct())
    return (number_rows(names, [F.col("name").isNull(), F.col("name")], "id")
            .select(F.col("id").cast("int").alias("id"), "name"))


def movie_titles(movies: DataFrame) -> DataFrame:
    """Clean title and release year per movie, for questions that need no genres."""
    return movies.select("movie_id", clean_title(F.col("title")).alias("title"), title_year(F.col("title")).alias("year"))


def curate_movies(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Clean title and release year, and genre names replaced by dictionary ids."""
    dictionary = genres.filter(F.col("name").isNotNull()).select(F.col("name").alias("piece"), "id")
    pieces = movies.select("movie_id", "title",
                           F.posexplode_outer(F.split(F.col("genres"), r"\|")).alias("pos", "piece"))
    with_ids = pieces.join(dictionary, "piece", "left")
    ordered_ids = F.transform(
        F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("pos", "id")))),
        lambda x: x["id"])
    grouped = with_ids.groupBy("movie_id").agg(F.any_value("title").alias("title"),
                                               ordered_ids.alias("genre_ids"))
    return grouped.select("movie_id", clean_title(F.col("title")).alias("title"),
                          title_year(F.col("title")).alias("year"),
                          F.col("genre_ids").cast("array<int>").alias("genre_ids"))


def curate_tags(tags: DataFrame) -> DataFrame:
    """One sorted tag set per user, movie text and tagging time (NULL is a value)."""
    grouped = tags.groupBy("user_id", "movie_id", "created_at").agg(
        F.array_sort(F.collect_set("tag")).alias("tags"))
    return grouped.select("user_id", "movie_id", "tags",
                          parse_mdy_timestamp(F.col("created_at"), seconds=False).alias("created_at"))


def raw_tags(tags: DataFrame) -> DataFrame:
    """The tag extract unchanged, every column as text."""
    return tags.select(*[F.col(c).cast("string").alias(c) for c in tags.columns])


# ---------------------------------------------------------------- questions

def _per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"))


def avg_rating_by_year(ratings: DataFrame) -> DataFrame:
    """Mean rating per movie and calendar year of rating, ordered by both."""
    return (ratings.groupBy("movie_id", F.year("created_at").alias("year"))
            .agg(F.avg("rating").alias("avg_rating"))
            .orderBy("movie_id", "year"))


def acclaimed_titles(ratings: DataFrame, movies: DataFrame, min_count: int = 100,
                     min_avg: float = 4.0) -> DataFrame:
    """Titles (namesakes merged) with at least ``min_count`` ratings and mean > ``min_avg``."""
    joined = _per_movie(ratings).join(movies.select("movie_id", "title"), "movie_id")
    by_title = joined.groupBy("title").agg(
        F.sum("n_rows").alias("review_cnt"),
        (F.sum("rating_sum") / F.sum("n_rated")).alias("avg_rating"))
    return by_title.filter((F.col("review_cnt") >= min_count) & (F.col("avg_rating") > min_avg))


def count_inactive_viewers(viewers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number of users with no rating at all."""
    raters = ratings.select("user_id").distinct()
    inactive = viewers.select("user_id").join(raters, "user_id", "left_anti")
    return inactive.agg(F.count(F.lit(1)).alias("inactive_users"))


def repeated_tags(tags: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag events whose user gave the same movie the same tag at another time.

    A row qualifies when its group of (user, movie text, tag) holds at least two
    different non-NULL times, which one aggregate per group decides; no pairs are built.
    """
    timed = tags.filter(F.col("created_at").isNotNull())
    keys = ["user_id", "movie_id", "tag"]
    spread = (timed.groupBy(*keys)
              .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
              .filter(F.col("first_at") != F.col("last_at")).select(*keys))
    qualifying = timed.join(spread, keys).select("user_id", "movie_id")
    users = viewers.select("user_id", F.concat(F.col("first_name"), F.lit(" "),
                                               F.col("last_name")).alias("user_name"))
    films = movies.select(F.col("movie_id").alias("__movie"), F.col("title").alias("movie_title"))
    return (qualifying.join(users, "user_id")
            .join(films, parse_int_text(F.col("movie_id")) == F.col("__movie"))
            .select("user_id", "user_name", "movie_id", "movie_title"))


def largest_tag_sets(tag_sets: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tag events with the most distinct tags, with the movie title."""
    films = movies.select(F.col("movie_id").alias("__movie"), F.col("title").alias("movie_title"))
    joined = tag_sets.join(films, parse_int_text(F.col("movie_id")) == F.col("__movie"))
    return (joined.orderBy(F.size("tags").desc(), F.col("__movie"), F.col("user_id"),
                           F.col("created_at").asc_nulls_last(), F.col("movie_id"))
            .limit(k)
            .select("movie_title", F.size("tags").cast("int").alias("num_tags"), "tags"))


def top_movies(ratings: DataFrame, movies: DataFrame, first_year: int = 2005,
               last_year: int = 2015, min_avg: float = 4.0, k: int = 10) -> DataFrame:
    """Top ``k`` movies released in the year range with mean rating >= ``min_avg``,
    by the sum of their ratings (ties to the smaller movie id)."""
    films = (movies.filter(F.col("year").between(first_year, last_year))
             .select("movie_id", F.col("title").alias("movie_title")))
    scored = (_per_movie(ratings).join(films, "movie_id")
              .select("movie_id", "movie_title", F.col("rating_sum").alias("sum_ratings"),
                      (F.col("rating_sum") / F.col("n_rated")).alias("avg_rating")))
    return (scored.filter(F.col("avg_rating") >= min_avg)
            .orderBy(F.col("sum_ratings").desc(), F.col("movie_id"))
            .limit(k).select("movie_title", "sum_ratings", "avg_rating"))


def movie_profile(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per movie that the catalogue, a rating or a tag names.

    Ratings and tags are counted per movie before the full outer joins, so a movie with
    a tenth of all ratings joins as one row. The most frequent tag wins ties by code point.
    """
    listed = F.filter(F.split("genres", r"\|"), lambda g: g != NO_GENRES)
    films = movies.select("movie_id", F.lit(True).alias("listed"), clean_title("title").alias("title"),
                          title_year("title").alias("year"), listed.alias("genres"))
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
    per_tag = (tags.select(parse_int_text("movie_id").alias("movie_id"), "tag").filter(F.col("movie_id").isNotNull())
               .groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("n")))
    tagged = per_tag.groupBy("movie_id").agg(
        F.sum("n").alias("tag_count"), F.min(F.struct(-F.col("n"), F.col("tag").alias("tag")))["tag"].alias("top_tag"))
    return (films.join(rated, "movie_id", "full").join(tagged, "movie_id", "full")
            .select("movie_id", F.col("listed").isNotNull().alias("in_catalogue"), "title", "year", "genres",
                    F.coalesce("rating_count", F.lit(0)).cast("bigint").alias("rating_count"), "avg_rating",
                    F.coalesce("tag_count", F.lit(0)).cast("bigint").alias("tag_count"), "top_tag"))


def movie_load_rejects(viewers: DataFrame, movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Values that curation cannot read or that refer to nothing, with the rows that hold them.

    Rows are counted per value first, so parsing and the anti joins see each value once.
    """
    def values(table: DataFrame, column: str) -> DataFrame:
        return (table.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw"))
                .agg(F.count(F.lit(1)).alias("row_count")))

    def found(rows: DataFrame, table: str, column: str, reason: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.lit(reason).alias("reason"), F.col("raw").cast("string").alias("raw_value"), "row_count")

    raw = F.col("raw")
    readers = [(viewers, "viewers", "birth_date", parse_mdy_date(raw)),
               (viewers, "viewers", "registration_date", parse_mdy_date(raw)),
               (movies, "movies", "title", title_year(raw)),
               (ratings, "ratings", "created_at", parse_mdy_timestamp(raw)),
               (tags, "movie_tags", "created_at", parse_mdy_timestamp(raw, seconds=False)),
               (tags, "movie_tags", "movie_id", parse_int_text(raw))]
    parts = [found(values(table, column).filter(parsed.isNull()), name, column, "unreadable")
             for table, name, column, parsed in readers]
    for table, name, column, owner in [(ratings, "ratings", "user_id", viewers), (ratings, "ratings", "movie_id", movies),
                                       (tags, "movie_tags", "user_id", viewers), (tags, "movie_tags", "movie_id", movies)]:
        key = parse_int_text(raw.cast("string"))
        named = values(table, column).withColumn("key", key).filter(F.col("key").isNotNull())
        unknown = named.join(owner.select(F.col(column).alias("key")), "key", "left_anti")
        parts.append(found(unknown, name, column, "unknown"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- the load

WAREHOUSE_TABLES = ["users", "ratings", "genres", "movies", "tags", "tags_raw"]


def publish_users(spark: SparkSession, viewers: DataFrame, database: str = "movie_warehouse",
                  root: str | None = None) -> DataFrame:
    """Replace the ``users`` table, partitioned by country and registration year, and read it back."""
    root = root or f"{checkpoint_root(spark)}/brickyard/tables/{database}"
    create_database(spark, database)
    users = curate_viewers(viewers)
    publish_table(spark, users, f"{database}.users", root, partition_by=["country", "registration_year"])
    return spark.table(f"{database}.users").select(*users.columns)


def load_movie_warehouse(spark: SparkSession, base_dir: str, database: str = "movie_warehouse",
                         root: str | None = None) -> DataFrame:
    """Read the four extracts, curate them and replace the six warehouse tables.

    ``users`` is partitioned by country and registration year. Each table is written
    to a new version folder and then switched, so a rerun replaces rather than appends.
    Returns ``(table_name, row_count)`` per table.
    """
    root = root or f"{checkpoint_root(spark)}/brickyard/tables/{database}"
    create_database(spark, database)
    viewers = read_extract(spark, base_dir, "viewers")
    movies = read_extract(spark, base_dir, "movies")
    ratings = read_extract(spark, base_dir, "ratings")
    tags = read_extract(spark, base_dir, "movie_tags")
    publish_users(spark, viewers, database, root)
    publish_table(spark, curate_ratings(ratings), f"{database}.ratings", root)
    publish_table(spark, genre_dictionary(movies), f"{database}.genres", root)
    genres = spark.table(f"{database}.genres")
    publish_table(spark, curate_movies(movies, genres), f"{database}.movies", root)
    publish_table(spark, curate_tags(tags), f"{database}.tags", root)
    publish_table(spark, raw_tags(tags), f"{database}.tags_raw", root)
    return table_row_counts(spark, {t: f"{database}.{t}" for t in WAREHOUSE_TABLES})


# ---------------------------------------------------------------- jobs over extracts

def _titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_titles(read_extract(spark, base_dir, "movies"))


def curate_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_users(spark, read_extract(spark, base_dir, "viewers"))


def curate_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate_ratings(read_extract(spark, base_dir, "ratings"))


def genre_dictionary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_dictionary(read_extract(spark, base_dir, "movies"))


def curate_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    movies = read_extract(spark, base_dir, "movies")
    return curate_movies(movies, genre_dictionary(movies))


def curate_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate_tags(read_extract(spark, base_dir, "movie_tags"))


def avg_rating_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_rating_by_year(curate_ratings_job(spark, base_dir))


def acclaimed_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return acclaimed_titles(curate_ratings_job(spark, base_dir), _titles(spark, base_dir))


def count_inactive_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_inactive_viewers(read_extract(spark, base_dir, "viewers"),
                                  read_extract(spark, base_dir, "ratings"))


def repeated_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_tags(read_extract(spark, base_dir, "movie_tags"),
                         read_extract(spark, base_dir, "viewers"),
                         _titles(spark, base_dir))


def largest_tag_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_tag_sets(curate_tags_job(spark, base_dir), _titles(spark, base_dir))


def top_movies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_movies(curate_ratings_job(spark, base_dir), _titles(spark, base_dir))


def movie_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_profile(*[read_extract(spark, base_dir, t) for t in ("movies", "ratings", "movie_tags")])


def movie_load_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_load_rejects(*[read_extract(spark, base_dir, t) for t in ("viewers", "movies", "ratings", "movie_tags")])


def movie_warehouse_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_movie_warehouse(spark, base_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_mdy_date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END")


def _sql_mdy_timestamp(col: str, seconds: bool = True) -> str:
    shape = "\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}" + (":\\d{2}" if seconds else "")
    fmt = "%m/%d/%Y %H:%M" + (":%S" if seconds else "")
    return f"CASE WHEN regexp_full_match({col}, '{shape}') THEN try_strptime({col}, '{fmt}') END"


def _sql_int_text(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?\\d+\\s*') THEN "
            f"TRY_CAST(regexp_extract({col}, '^\\s*([+-]?\\d+)\\s*$', 1) AS BIGINT) END")


_SQL_TRIMMED = "regexp_replace(title, '\\s+$', '')"
_SQL_STEM = (f"CASE WHEN regexp_matches({_SQL_TRIMMED}, ' \\(\\d{{4}}\\)$') "
             f"THEN regexp_replace({_SQL_TRIMMED}, ' \\(\\d{{4}}\\)$', '') ELSE {_SQL_TRIMMED} END")
_SQL_ARTICLE = "'^(.*): (The|A|An|Les|El|La)$'"

CLEAN_MOVIES_CTE = f"""clean_movies AS (
  SELECT movie_id,
    CASE WHEN regexp_matches(stem, {_SQL_ARTICLE})
         THEN regexp_extract(stem, {_SQL_ARTICLE}, 2) || ' ' || regexp_extract(stem, {_SQL_ARTICLE}, 1)
         ELSE stem END AS title,
    CASE WHEN regexp_matches({_SQL_TRIMMED}, ' \\(\\d{{4}}\\)$')
         THEN CAST(regexp_extract({_SQL_TRIMMED}, ' \\((\\d{{4}})\\)$', 1) AS INT) END AS year,
    genres
  FROM (SELECT *, {_SQL_STEM} AS stem FROM movies))"""

CURATED_RATINGS_CTE = f"""curated_ratings AS (
  SELECT user_id, movie_id, rating, {_sql_mdy_timestamp('created_at')} AS created_at FROM ratings)"""

GENRE_DICTIONARY_CTE = """genre_dictionary AS (
  SELECT CAST(row_number() OVER (ORDER BY name IS NULL, name) AS INT) AS id, name
  FROM (SELECT DISTINCT CASE WHEN p <> '(no genres listed)' THEN p END AS name
        FROM (SELECT unnest(string_split(genres, '|')) AS p FROM movies)))"""

TAG_SETS_CTE = f"""tag_sets AS (
  SELECT user_id, movie_id, list_sort(list(DISTINCT tag)) AS tags,
         {_sql_mdy_timestamp('created_at', seconds=False)} AS created_at
  FROM movie_tags GROUP BY user_id, movie_id, created_at)"""

CURATE_VIEWERS_SQL = f"""
SELECT user_id, first_name, last_name, {_sql_mdy_date('birth_date')} AS birth_date, country,
       {_sql_mdy_date('registration_date')} AS registration_date,
       CAST(year({_sql_mdy_date('registration_date')}) AS INT) AS registration_year
FROM viewers"""

CURATE_RATINGS_SQL = f"WITH {CURATED_RATINGS_CTE} SELECT * FROM curated_ratings"

GENRE_DICTIONARY_SQL = f"WITH {GENRE_DICTIONARY_CTE} SELECT id, name FROM genre_dictionary"

CURATE_MOVIES_SQL = f"""
WITH {GENRE_DICTIONARY_CTE}, {CLEAN_MOVIES_CTE},
pieces AS (
  SELECT movie_id, unnest(string_split(genres, '|')) AS p,
         unnest(generate_series(1, len(string_split(genres, '|')))) AS ord
  FROM movies),
ids AS (
  SELECT movie_id, list(g.id ORDER BY ord) FILTER (WHERE g.id IS NOT NULL) AS genre_ids
  FROM pieces LEFT JOIN genre_dictionary g ON g.name = pieces.p GROUP BY movie_id)
SELECT m.movie_id, m.title, m.year, coalesce(ids.genre_ids, CAST([] AS INT[])) AS genre_ids
FROM clean_movies m LEFT JOIN ids USING (movie_id)"""

CURATE_TAGS_SQL = f"WITH {TAG_SETS_CTE} SELECT user_id, movie_id, tags, created_at FROM tag_sets"

AVG_RATING_BY_YEAR_SQL = f"""
WITH {CURATED_RATINGS_CTE}
SELECT movie_id, CAST(year(created_at) AS INT) AS year, avg(rating) AS avg_rating
FROM curated_ratings GROUP BY 1, 2 ORDER BY movie_id NULLS FIRST, year NULLS FIRST"""

ACCLAIMED_TITLES_SQL = f"""
WITH {CLEAN_MOVIES_CTE}
SELECT m.title, count(*) AS review_cnt, avg(r.rating) AS avg_rating
FROM ratings r JOIN clean_movies m USING (movie_id)
GROUP BY m.title HAVING count(*) >= 100 AND avg(r.rating) > 4"""

COUNT_INACTIVE_VIEWERS_SQL = """
SELECT count(*) AS inactive_users FROM viewers v
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = v.user_id)"""

REPEATED_TAGS_SQL = f"""
WITH {CLEAN_MOVIES_CTE}, t AS (SELECT * FROM movie_tags WHERE created_at IS NOT NULL)
SELECT a.user_id, v.first_name || ' ' || v.last_name AS user_name, a.movie_id,
       m.title AS movie_title
FROM t a JOIN viewers v ON v.user_id = a.user_id
JOIN clean_movies m ON m.movie_id = {_sql_int_text('a.movie_id')}
WHERE EXISTS (SELECT 1 FROM t b WHERE b.user_id = a.user_id AND b.movie_id = a.movie_id
              AND b.tag = a.tag AND b.created_at <> a.created_at)"""

LARGEST_TAG_SETS_SQL = f"""
WITH {CLEAN_MOVIES_CTE}, {TAG_SETS_CTE}
SELECT m.title AS movie_title, CAST(len(s.tags) AS INT) AS num_tags, s.tags
FROM tag_sets s JOIN clean_movies m ON m.movie_id = {_sql_int_text('s.movie_id')}
ORDER BY len(s.tags) DESC, m.movie_id, s.user_id, s.created_at NULLS LAST, s.movie_id
LIMIT 3"""

TOP_MOVIES_SQL = f"""
WITH {CLEAN_MOVIES_CTE},
per_movie AS (SELECT movie_id, sum(rating) AS s, avg(rating) AS a FROM ratings GROUP BY movie_id)
SELECT m.title AS movie_title, p.s AS sum_ratings, p.a AS avg_rating
FROM per_movie p JOIN clean_movies m USING (movie_id)
WHERE m.year BETWEEN 2005 AND 2015 AND p.a >= 4
ORDER BY p.s DESC, movie_id LIMIT 10"""

MOVIE_WAREHOUSE_LOAD_SQL = f"""
WITH {GENRE_DICTIONARY_CTE}, {TAG_SETS_CTE}
SELECT 'users' AS table_name, (SELECT count(*) FROM viewers) AS row_count
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings)
UNION ALL SELECT 'genres', (SELECT count(*) FROM genre_dictionary)
UNION ALL SELECT 'movies', (SELECT count(*) FROM movies)
UNION ALL SELECT 'tags', (SELECT count(*) FROM tag_sets)
UNION ALL SELECT 'tags_raw', (SELECT count(*) FROM movie_tags)"""

MOVIE_PROFILE_SQL = f"""
WITH {CLEAN_MOVIES_CTE},
t AS (SELECT {_sql_int_text('movie_id')} AS id, tag FROM movie_tags),
named AS (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings UNION SELECT id FROM t WHERE id IS NOT NULL),
r AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM ratings GROUP BY movie_id),
g AS (SELECT id, tag, count(*) AS n FROM t GROUP BY id, tag),
top AS (SELECT id, sum(n) AS n, first(tag ORDER BY n DESC, tag) AS tag FROM g GROUP BY id)
SELECT movie_id, m.movie_id IS NOT NULL AS in_catalogue, m.title, m.year,
  list_filter(string_split(m.genres, '|'), lambda x: x <> '(no genres listed)') AS genres,
  coalesce(r.n, 0) AS rating_count, r.mean AS avg_rating, CAST(coalesce(top.n, 0) AS BIGINT) AS tag_count, top.tag AS top_tag
FROM named LEFT JOIN clean_movies m USING (movie_id) LEFT JOIN r USING (movie_id) LEFT JOIN top ON top.id = movie_id"""


def _sql_rejects(table: str, column: str, reason: str, condition: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{reason}' AS reason, "
            f"CAST({column} AS VARCHAR) AS raw_value, count(*) AS row_count FROM {table} "
            f"WHERE {column} IS NOT NULL AND {condition} GROUP BY {column}")


MOVIE_LOAD_REJECTS_SQL = " UNION ALL ".join([
    _sql_rejects("viewers", "birth_date", "unreadable", f"({_sql_mdy_date('birth_date')}) IS NULL"),
    _sql_rejects("viewers", "registration_date", "unreadable", f"({_sql_mdy_date('registration_date')}) IS NULL"),
    _sql_rejects("movies", "title", "unreadable", "NOT regexp_matches(title, ' \\(\\d{4}\\)\\s*$')"),
    _sql_rejects("ratings", "created_at", "unreadable", f"({_sql_mdy_timestamp('created_at')}) IS NULL"),
    _sql_rejects("movie_tags", "created_at", "unreadable", f"({_sql_mdy_timestamp('created_at', False)}) IS NULL"),
    _sql_rejects("movie_tags", "movie_id", "unreadable", f"({_sql_int_text('movie_id')}) IS NULL"),
    _sql_rejects("ratings", "user_id", "unknown", "user_id NOT IN (SELECT user_id FROM viewers)"),
    _sql_rejects("ratings", "movie_id", "unknown", "movie_id NOT IN (SELECT movie_id FROM movies)"),
    _sql_rejects("movie_tags", "user_id", "unknown", "user_id NOT IN (SELECT user_id FROM viewers)"),
    _sql_rejects("movie_tags", "movie_id", "unknown",
                 f"({_sql_int_text('movie_id')}) NOT IN (SELECT movie_id FROM movies)"),
])
