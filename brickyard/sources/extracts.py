"""Declared schemas of the raw extracts and a reader that binds them by column name.

Every job reads its inputs through :func:`read_extract`, so a reordered or widened
extract file cannot shift values into the wrong column, and only the columns a job
selects are read from Parquet (column pruning reaches the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

_AGAINST = ["bug", "dark", "dragon", "electric", "fairy", "fight", "fire", "flying", "ghost",
            "grass", "ground", "ice", "normal", "poison", "psychic", "rock", "steel", "water"]
# The twelve creature measures that the type report averages.
CREATURE_MEASURES = ["attack", "base_egg_steps", "base_happiness", "base_total", "capture_rate",
                     "defense", "height_m", "hp", "sp_attack", "sp_defense", "speed", "weight_kg"]
CREATURE_AGAINST = [f"against_{t}" for t in _AGAINST]

EXTRACT_SCHEMAS: dict[str, str] = {
    "viewers": "user_id bigint, first_name string, last_name string, birth_date string, "
               "country string, registration_date string",
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, created_at string",
    "movie_tags": "user_id bigint, movie_id string, tag string, created_at string",
    "heroes": "name string, alignment string, intelligence int, strength int, speed int, "
              "durability int, power int, combat int, total int, height double, "
              "flight boolean, peak_human_condition boolean, mind_control boolean",
    "artists": "artist_name string, country string, tags string, listeners_lastfm bigint, "
               "scrobbles_lastfm bigint",
    "songs": "track_id string, artists string, name string, year int, duration_ms bigint, "
             "energy double, danceability double, popularity int, loudness double, "
             "explicit boolean",
    "staff_snapshots": "employee_id bigint, first_name string, last_name string, "
                       "job_description string, job_type string, is_remote_employee int, "
                       "salary int, manager_id bigint, employment_start_date string, "
                       "employment_end_date string, effective_date string",
    "loan_schedules": "credit_id bigint, due_date string, monthly_payment int, "
                      "remaining_amount int, effective_end_date string",
    "creature_feed": "uid string, emitted_at timestamp, type string, name string, "
                     "abilities string, is_legendary string, "
                     + ", ".join(f"{c} string" for c in CREATURE_AGAINST + CREATURE_MEASURES),
    "listings": "id bigint, listing_url string, name string, neighbourhood string, "
                "property_type string, host_id bigint, host_url string, host_name string, "
                "host_response_time string, valid_as_of timestamp",
    "reviews": "id bigint, listing_id bigint, user_id bigint, user_name string, "
               "user_country string, review_date date, comments string",
}


def extract_schema(name: str) -> StructType:
    return StructType.fromDDL(EXTRACT_SCHEMAS[name])


def extract_columns(name: str) -> list[str]:
    """Declared column names, in order, without needing a session."""
    return [part.split()[0] for part in EXTRACT_SCHEMAS[name].split(", ")]


def extract_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and give them the declared types.

    A missing column is an error. Timestamps stored without a zone are read as UTC
    wall-clock times.
    """
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet extract from ``base_dir`` with its declared schema."""
    return bind_by_name(spark.read.parquet(extract_path(base_dir, name)), extract_schema(name))
