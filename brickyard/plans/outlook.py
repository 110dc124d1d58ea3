"""Day-by-day reports read from the histories: staff movements and expected repayments.

Both add up changes instead of listing every employee or payment on every day, so they
cost in proportion to the versions of a history, not to its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from brickyard.operators.daily import daily_levels, fill_gaps
from brickyard.operators.scd2 import END, START
from brickyard.plans import history as hi

STAFF_FLOWS = ["joined", "left_staff", "moved_in", "moved_out"]


def _changes(names: list[str], day: Column, group: Column, **values: Column) -> Column:
    """One change as a struct; values that are not named are 0."""
    return F.struct(day.alias("day"), group.alias("group"),
                    *[values.get(n, F.lit(0)).cast("bigint").alias(n) for n in names])


def staff_movement_report(history: DataFrame) -> DataFrame:
    """Head count, payroll and movements per job for every day of the staff history.

    An employee is on staff from the start of their first version to the end of their
    last; days that no version covers count to the version before. A change of job is a
    move out of the old job and into the new one. Jobs without anybody and without a
    movement have no row. NULL is a job of its own, and a NULL salary counts 0.
    """
    versions = Window.partitionBy("employee_id").orderBy(START)
    job = F.col("job_description")
    spans = fill_gaps(history.select("employee_id", "job_description", "salary", START, END), "employee_id", START, END)
    spans = spans.select("*", F.lag(START).over(versions).isNull().alias("first"), F.lead(START).over(versions).isNull().alias("last"),
                         F.lag(job).over(versions).alias("old_job"))
    names = ["head_count", "payroll", *STAFF_FLOWS]
    pay, after = F.coalesce("salary", F.lit(0)), F.date_add(END, 1)
    moved = ~F.col("first") & ~job.eqNullSafe(F.col("old_job"))
    begins = _changes(names, F.col(START), job, head_count=F.lit(1), payroll=pay, joined=F.col("first"), moved_in=moved)
    ends = _changes(names, after, job, head_count=F.lit(-1), payroll=-pay, left_staff=F.col("last"))
    leaves_job = F.when(moved, _changes(names, F.col(START), F.col("old_job"), moved_out=F.lit(1)))
    changes = (spans.select(F.explode(F.array(begins, ends, leaves_job)).alias("change"))
               .where("change is not null").select("change.*"))
    last_day = history.select(F.max(END)).scalar()
    busy = F.greatest("head_count", *STAFF_FLOWS) > 0
    return (daily_levels(changes, "group", "day", names[:2], STAFF_FLOWS).where(busy & (F.col("day") <= last_day))
            .select("day", F.col("group").alias("job_description"), *names))


def loan_cashflow_outlook(history: DataFrame) -> DataFrame:
    """Repayments expected per calendar month, as known on each day of the loan history.

    A day knows the schedules of all credits that are open on it, and counts payments due
    on that day or later. Days that no version of an open credit covers go by the version
    before. Months without a payment have no row; payments without a due date are left out.
    """
    rows = (fill_gaps(history.select("credit_id", "due_date", "monthly_payment", START, END), "credit_id", START, END)
            .withColumn("until", F.least(END, "due_date")).where((F.col("due_date") >= F.col(START)))
            .withColumn("due_month", F.trunc("due_date", "month")))
    names = ["expected_payment", "credit_count"]

    def both_ends(df: DataFrame, name: str, value: Column) -> DataFrame:
        ends = [_changes(names, F.col(START), F.col("due_month"), **{name: value}),
                _changes(names, F.date_add("until", 1), F.col("due_month"), **{name: -value})]
        return df.select(F.explode(F.array(*ends)).alias("change")).select("change.*")

    credits = rows.groupBy("credit_id", START, "due_month").agg(F.max("until").alias("until"))
    changes = both_ends(rows, "expected_payment", F.coalesce("monthly_payment", F.lit(0)).cast("bigint")).unionByName(
        both_ends(credits, "credit_count", F.lit(1)))
    return (daily_levels(changes, "group", "day", names, []).where("credit_count > 0")
            .select(F.col("day").alias("known_on"), F.col("group").alias("due_month"), *names))


def staff_movement_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_movement_report(hi.staff_history_build_job(spark, base_dir))


def loan_cashflow_outlook_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_cashflow_outlook(hi.loan_schedule_history_job(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STAFF_MOVEMENT_REPORT_SQL = f"""WITH {hi.STAFF_HISTORY_CTE},
spans AS (
  SELECT employee_id, job_description, salary, effective_start_date AS s,
         coalesce(lead(effective_start_date) OVER (PARTITION BY employee_id ORDER BY effective_start_date) - 1,
                  effective_end_date) AS e FROM flagged),
daily AS (
  SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day, employee_id, job_description, salary
  FROM spans),
marked AS (
  SELECT *, lag(day) OVER w AS day_before, lag(job_description) OVER w AS job_before, lead(day) OVER w AS day_after
  FROM daily WINDOW w AS (PARTITION BY employee_id ORDER BY day)),
facts AS (
  SELECT day, job_description, 1 AS head, coalesce(salary, 0) AS pay, CAST(day_before IS NULL AS INT) AS joined, 0 AS gone,
         CAST(day_before IS NOT NULL AND job_before IS DISTINCT FROM job_description AS INT) AS moved_in, 0 AS moved_out
  FROM marked
  UNION ALL SELECT day, job_before, 0, 0, 0, 0, 0, 1 FROM marked
  WHERE day_before IS NOT NULL AND job_before IS DISTINCT FROM job_description
  UNION ALL SELECT day + 1, job_description, 0, 0, 0, 1, 0, 0 FROM marked
  WHERE day_after IS NULL AND day < (SELECT max(day) FROM daily))
SELECT day, job_description, CAST(sum(head) AS BIGINT) AS head_count, CAST(sum(pay) AS BIGINT) AS payroll,
       CAST(sum(joined) AS BIGINT) AS joined, CAST(sum(gone) AS BIGINT) AS left_staff,
       CAST(sum(moved_in) AS BIGINT) AS moved_in, CAST(sum(moved_out) AS BIGINT) AS moved_out
FROM facts GROUP BY day, job_description"""

LOAN_CASHFLOW_OUTLOOK_SQL = f"""WITH versions AS ({hi.LOAN_SCHEDULE_HISTORY_SQL}),
starts AS (
  SELECT credit_id, effective_start_date, coalesce(
           lead(effective_start_date) OVER (PARTITION BY credit_id ORDER BY effective_start_date) - 1,
           effective_end_date) AS until
  FROM (SELECT DISTINCT credit_id, effective_start_date, effective_end_date FROM versions)),
known AS (
  SELECT CAST(unnest(generate_series(effective_start_date, until, INTERVAL 1 DAY)) AS DATE) AS known_on,
         credit_id, due_date, monthly_payment
  FROM versions JOIN starts USING (credit_id, effective_start_date))
SELECT known_on, CAST(date_trunc('month', due_date) AS DATE) AS due_month,
       CAST(sum(monthly_payment) AS BIGINT) AS expected_payment, count(DISTINCT credit_id) AS credit_count
FROM known WHERE due_date >= known_on GROUP BY 1, 2"""
