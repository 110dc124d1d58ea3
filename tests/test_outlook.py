"""Daily reports over the histories against SQL that lists every day."""

import datetime as dt

import pytest

from brickyard.plans import history as hi, outlook
from tests.rowcompare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [(outlook.staff_movement_report_job, outlook.STAFF_MOVEMENT_REPORT_SQL),
                                     (outlook.loan_cashflow_outlook_job, outlook.LOAN_CASHFLOW_OUTLOOK_SQL)], ids=["staff", "loans"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    cols, got = spark_rows(job(spark, base))
    dcols, want = duck_rows(base, sql)
    assert cols == dcols and want
    assert_same_rows(got, want)


def test_missing_days_moves_and_leavers(spark):
    def day(n):
        return dt.date(2024, 3, n)
    history = spark.createDataFrame(
        [(1, "dev", 100, day(1), day(2)), (1, "ops", None, day(5), day(5)),     # days 3 and 4 are missing
         (2, "dev", 70, day(1), day(6)), (3, "ops", 50, day(2), day(3))],
        f"employee_id long, job_description string, salary int, {hi.scd2.START} date, {hi.scd2.END} date")
    got = {(r.day.day, r.job_description): tuple(r)[2:] for r in outlook.staff_movement_report(history).collect()}
    assert got == {
        (1, "dev"): (2, 170, 2, 0, 0, 0), (2, "dev"): (2, 170, 0, 0, 0, 0), (2, "ops"): (1, 50, 1, 0, 0, 0),
        (3, "dev"): (2, 170, 0, 0, 0, 0), (3, "ops"): (1, 50, 0, 0, 0, 0), (4, "dev"): (2, 170, 0, 0, 0, 0),
        (4, "ops"): (0, 0, 0, 1, 0, 0), (5, "dev"): (1, 70, 0, 0, 0, 1), (5, "ops"): (1, 0, 0, 0, 1, 0),
        (6, "dev"): (1, 70, 0, 0, 0, 0), (6, "ops"): (0, 0, 0, 1, 0, 0)}
