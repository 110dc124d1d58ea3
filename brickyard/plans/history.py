"""Type 2 history tables from daily snapshots: staff records and loan schedules.

Jobs here build a history in one pass, merge one or many days into an existing
history, run a rerunnable day-by-day load into a catalog table, and report each key's
current end. All of them share :mod:`brickyard.operators.scd2`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from brickyard.functions import parse_compact_date, parse_day_month_year, parse_mdy_date
from brickyard.operators import scd2
from brickyard.operators.cleaning import add_fingerprint
from brickyard.session import checkpoint_root, scratch_path
from brickyard.sources.catalog import add_partition, create_database, create_partitioned_table, table_exists
from brickyard.sources.extracts import read_extract

STAFF_KEYS = ["employee_id"]
STAFF_TRACKED = ["first_name", "last_name", "job_description", "job_type", "is_remote_employee",
                 "salary", "manager_id", "employment_start_date", "employment_end_date"]
STAFF_COLUMNS = [*STAFF_KEYS, *STAFF_TRACKED, scd2.START, scd2.END, scd2.FIRST, scd2.LAST]
DAY = "snapshot_day"

LOAN_KEYS = ["credit_id"]
LOAN_MEMBERS = ["due_date", "monthly_payment", "remaining_amount"]

DEFAULT_CUT = dt.date(2024, 4, 1)


def parse_staff(raw: DataFrame) -> DataFrame:
    """Typed staff snapshot rows with their snapshot day; bad dates become NULL."""
    return raw.select(
        *STAFF_KEYS, *STAFF_TRACKED[:7],
        parse_compact_date(F.col("employment_start_date")).alias("employment_start_date"),
        parse_compact_date(F.col("employment_end_date")).alias("employment_end_date"),
        parse_day_month_year(F.col("effective_date")).alias(DAY))


def staff_history_build(staff: DataFrame) -> DataFrame:
    return scd2.build_history(staff, STAFF_KEYS, STAFF_TRACKED, DAY).select(*STAFF_COLUMNS)


def staff_history_merge(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    return scd2.merge_snapshots(history, snapshots, STAFF_KEYS, STAFF_TRACKED, DAY).select(*STAFF_COLUMNS)


def staff_current_end(history: DataFrame) -> DataFrame:
    """The end day of each employee's current version."""
    return (history.filter(F.col(scd2.LAST) == 1)
            .groupBy(*STAFF_KEYS).agg(F.max(scd2.END).alias("last_effective_day")))


def staff_history_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Each employee's version in force on ``day``, with the day it was asked for.

    Versions of one key never overlap, so at most one row per employee qualifies. The
    two range conditions are plain column filters, so over a stored history table they
    reach the Parquet scan as pushed filters.
    """
    on = F.lit(day).cast("date")
    return (history.filter((F.col(scd2.START) <= on) & (F.col(scd2.END) >= on))
            .select(on.alias("as_of_date"), *STAFF_COLUMNS))


def staff_change_log(history: DataFrame) -> DataFrame:
    """One row per attribute that differs between an employee's neighbouring versions.

    Values are text; NULL equals only NULL. The first version of an employee and a
    version that resumes equal values after missing days give no row.
    """
    versions = Window.partitionBy(*STAFF_KEYS).orderBy(scd2.START)
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in STAFF_TRACKED])
    pairs = history.select(*STAFF_KEYS, F.col(scd2.START).alias("changed_on"), values.alias("new"),
                           F.lag(values).over(versions).alias("old")).filter(F.col("old").isNotNull())
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                                 F.col(f"new.{c}").alias("new_value")) for c in STAFF_TRACKED])
    return (pairs.select(*STAFF_KEYS, "changed_on", F.explode(changes).alias("change"))
            .select(*STAFF_KEYS, "changed_on", "change.*")
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def parse_loans(raw: DataFrame) -> DataFrame:
    """Typed schedule rows with their snapshot day."""
    return raw.select(*LOAN_KEYS, parse_mdy_date(F.col("due_date")).alias("due_date"),
                      "monthly_payment", "remaining_amount",
                      parse_mdy_date(F.col("effective_end_date")).alias(DAY))


def loan_schedule_history(loans: DataFrame) -> DataFrame:
    """Set-valued history: a credit's version is its whole schedule on a day."""
    return scd2.build_set_history(loans, LOAN_KEYS, LOAN_MEMBERS, DAY)


def loan_schedule_merge(history: DataFrame, loans: DataFrame) -> DataFrame:
    """Merge later schedules into an existing set-valued history."""
    return scd2.merge_set_snapshots(history, loans, LOAN_KEYS, LOAN_MEMBERS, DAY)


CURRENT_PART = "current"


def load_staff_day(spark: SparkSession, snapshots: DataFrame, day: dt.date, table: str, root: str) -> bool:
    """Merge one day's snapshot into the stored history.

    The table keeps current versions in one partition and the versions that each day
    closed in a partition of that day. A run reads and writes current versions only, so
    it costs in proportion to the staff, however long the history is. The batch is
    validated first (one distinct row per employee), so a bad batch fails the run and
    leaves the table as it was. A day already loaded writes nothing. A run that broke off
    is repaired by running its day again. Returns whether anything was written.
    """
    batch = snapshots.filter(F.col(DAY) == F.lit(day)).select(*STAFF_KEYS, *STAFF_TRACKED, DAY)
    current = spark.table(table).filter(F.col("part") == CURRENT_PART).select(*STAFF_COLUMNS)
    ends = current.select(*STAFF_KEYS, F.col(scd2.END).alias("__current_end"))
    valid, fresh = scd2.validate_batch(batch, STAFF_KEYS, DAY, ends)
    if not fresh:
        return False
    merged = scd2.merge_snapshots(current, valid, STAFF_KEYS, STAFF_TRACKED, DAY, validated=True)
    location = f"{root.rstrip('/')}/history/{uuid.uuid4().hex}"
    (merged.select(*STAFF_COLUMNS, F.col(scd2.LAST).alias("open"))
     .write.partitionBy("open").parquet(location))
    add_partition(spark, table, "part", day.isoformat(), f"{location}/open=0")
    add_partition(spark, table, "part", CURRENT_PART, f"{location}/open=1")
    return True


def stage_days(staff: DataFrame, path: str) -> DataFrame:
    """Write parsed snapshots once, partitioned by day, and read them back.

    Each daily run then reads only its own day's folder (partition pruning) instead of
    scanning every snapshot again.
    """
    spark = staff.sparkSession
    dated = staff.filter(F.col(DAY).isNotNull())
    dated.hint("rebalance", DAY).write.mode("errorifexists").partitionBy(DAY).parquet(path)
    return spark.read.schema(dated.schema).parquet(path)


def staff_history_daily_load(spark: SparkSession, staff: DataFrame, table: str = "staff.history",
                             root: str | None = None) -> DataFrame:
    """Load every snapshot day in ascending order, one run per day, into ``table``."""
    database = table.split(".")[0]
    root = root or f"{checkpoint_root(spark)}/brickyard/tables/{database}"
    create_database(spark, database)
    if not table_exists(spark, table):
        empty = staff_history_build(staff.limit(0))
        create_partitioned_table(spark, table, empty.schema, "part", root)
    staged = stage_days(staff, scratch_path(spark, "staff_days"))
    for row in staged.select(DAY).distinct().orderBy(DAY).collect():
        load_staff_day(spark, staged, row[0], table, root)
    return spark.table(table).select(*STAFF_COLUMNS)


# ---------------------------------------------------------------- jobs over extracts

def _staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_staff(read_extract(spark, base_dir, "staff_snapshots"))


def staff_history_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_history_build(_staff(spark, base_dir))


def staff_history_merge_day_job(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    staff = _staff(spark, base_dir)
    if day is None:
        day = staff.agg(F.max(DAY)).first()[0]
    history = staff_history_build(staff.filter(F.col(DAY) < F.lit(day)))
    return staff_history_merge(history, staff.filter(F.col(DAY) == F.lit(day)))


def staff_history_merge_days_job(spark: SparkSession, base_dir: str, cut: dt.date = DEFAULT_CUT) -> DataFrame:
    staff = _staff(spark, base_dir)
    history = staff_history_build(staff.filter(F.col(DAY) < F.lit(cut)))
    return staff_history_merge(history, staff.filter(F.col(DAY) >= F.lit(cut)))


def staff_history_daily_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all days into a new history table."""
    return staff_history_daily_load(spark, _staff(spark, base_dir), table=f"staff.history_{uuid.uuid4().hex[:12]}")


def staff_current_end_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_current_end(staff_history_build_job(spark, base_dir))


def staff_history_as_of_job(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_CUT) -> DataFrame:
    return staff_history_as_of(staff_history_build_job(spark, base_dir), day)


def loan_schedule_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_schedule_history(parse_loans(read_extract(spark, base_dir, "loan_schedules")))


def loan_schedule_merge_day_job(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Merge the schedules of ``day`` (default: the latest) into the history of all days before it."""
    loans = parse_loans(read_extract(spark, base_dir, "loan_schedules"))
    if day is None:
        day = loans.agg(F.max(DAY)).first()[0]
    history = loan_schedule_history(loans.filter(F.col(DAY) < F.lit(day)))
    return loan_schedule_merge(history, loans.filter(F.col(DAY) == F.lit(day)))


def staff_change_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_change_log(staff_history_build_job(spark, base_dir))


def row_fingerprint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_extract(spark, base_dir, "staff_snapshots")
    return add_fingerprint(raw, ["employee_id", "effective_date"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_COMPACT = ("CASE WHEN regexp_full_match({c}, '\\d{{8}}') "
                "THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END")
_SQL_DMY = ("CASE WHEN regexp_full_match({c}, '\\d{{1,2}}-[A-Z][a-z]{{2}}-\\d{{2}}') "
            "THEN CAST(try_strptime({c}, '%d-%b-%y') AS DATE) END")
_SQL_MDY = ("CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _sql_islands(source: str, keys: str, tracked: list[str], day: str) -> str:
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    firsts = ", ".join(f"any_value({c}) AS {c}" for c in tracked)
    return f"""marks AS (
  SELECT *, CASE WHEN lag({day}) OVER w IS NULL OR {day} <> lag({day}) OVER w + 1 OR {changed}
            THEN 1 ELSE 0 END AS opens
  FROM {source} WINDOW w AS (PARTITION BY {keys} ORDER BY {day})),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY {day} ROWS UNBOUNDED PRECEDING) AS ver FROM marks),
versions AS (
  SELECT {keys}, ver, {firsts}, min({day}) AS effective_start_date, max({day}) AS effective_end_date
  FROM numbered GROUP BY {keys}, ver),
flagged AS (
  SELECT *, CAST(CASE WHEN effective_start_date = min(effective_start_date) OVER (PARTITION BY {keys})
                 THEN 1 ELSE 0 END AS INT) AS is_first,
            CAST(CASE WHEN effective_start_date = max(effective_start_date) OVER (PARTITION BY {keys})
                 THEN 1 ELSE 0 END AS INT) AS is_last
  FROM versions)"""


STAFF_HISTORY_CTE = f"""staff AS (
  SELECT DISTINCT employee_id, first_name, last_name, job_description, job_type, is_remote_employee,
    salary, manager_id, {_SQL_COMPACT.format(c='employment_start_date')} AS employment_start_date,
    {_SQL_COMPACT.format(c='employment_end_date')} AS employment_end_date,
    {_SQL_DMY.format(c='effective_date')} AS snapshot_day
  FROM staff_snapshots WHERE {_SQL_DMY.format(c='effective_date')} IS NOT NULL),
{_sql_islands('staff', 'employee_id', STAFF_TRACKED, 'snapshot_day')}"""

STAFF_HISTORY_BUILD_SQL = f"WITH {STAFF_HISTORY_CTE} SELECT {', '.join(STAFF_COLUMNS)} FROM flagged"
STAFF_HISTORY_MERGE_DAY_SQL = STAFF_HISTORY_BUILD_SQL
STAFF_HISTORY_MERGE_DAYS_SQL = STAFF_HISTORY_BUILD_SQL
STAFF_HISTORY_DAILY_LOAD_SQL = STAFF_HISTORY_BUILD_SQL
STAFF_HISTORY_AS_OF_SQL = (f"WITH {STAFF_HISTORY_CTE} SELECT DATE '{DEFAULT_CUT.isoformat()}' AS as_of_date, "
                           f"{', '.join(STAFF_COLUMNS)} FROM flagged WHERE effective_start_date <= "
                           f"DATE '{DEFAULT_CUT.isoformat()}' AND effective_end_date >= DATE '{DEFAULT_CUT.isoformat()}'")
STAFF_CURRENT_END_SQL = (f"WITH {STAFF_HISTORY_CTE} SELECT employee_id, effective_end_date AS "
                         "last_effective_day FROM flagged WHERE is_last = 1")

LOAN_SCHEDULE_HISTORY_SQL = f"""WITH loans AS (
  SELECT DISTINCT credit_id, {_SQL_MDY.format(c='due_date')} AS due_date, monthly_payment,
         remaining_amount, {_SQL_MDY.format(c='effective_end_date')} AS snapshot_day
  FROM loan_schedules WHERE {_SQL_MDY.format(c='effective_end_date')} IS NOT NULL),
sets AS (
  SELECT credit_id, snapshot_day,
         list_sort(list({{'due_date': due_date, 'monthly_payment': monthly_payment,
                          'remaining_amount': remaining_amount}})) AS members
  FROM loans GROUP BY credit_id, snapshot_day),
{_sql_islands('sets', 'credit_id', ['members'], 'snapshot_day')}
SELECT credit_id, m.due_date, m.monthly_payment, m.remaining_amount, effective_start_date,
       effective_end_date, is_first, is_last
FROM (SELECT *, unnest(members) AS m FROM flagged)"""

LOAN_SCHEDULE_MERGE_DAY_SQL = LOAN_SCHEDULE_HISTORY_SQL

STAFF_CHANGE_LOG_SQL = f"WITH {STAFF_HISTORY_CTE}" + " UNION ALL ".join(
    f"""
SELECT * FROM (SELECT employee_id, effective_start_date AS changed_on, '{c}' AS column_name,
  CAST(lag({c}) OVER w AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value
  FROM flagged WINDOW w AS (PARTITION BY employee_id ORDER BY effective_start_date)
  QUALIFY lag(employee_id) OVER w IS NOT NULL AND {c} IS DISTINCT FROM lag({c}) OVER w)"""
    for c in STAFF_TRACKED)

ROW_FINGERPRINT_SQL = """
SELECT employee_id, effective_date, concat_ws('||', """ + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'used_to_be_null')" for c in
    ["first_name", "last_name", "job_description", "job_type", "is_remote_employee", "salary",
     "manager_id", "employment_start_date", "employment_end_date"]) + ") AS concatenated FROM staff_snapshots"
