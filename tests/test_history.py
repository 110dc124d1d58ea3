"""Type 2 history jobs: reference SQL, laws, and hand-checked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brickyard.operators import scd2
from brickyard.plans import history as hi
from tests.rowcompare import assert_same_rows, duck_rows, plan_text, spark_rows

CASES = [
    (hi.staff_history_build_job, hi.STAFF_HISTORY_BUILD_SQL),
    (hi.staff_history_merge_day_job, hi.STAFF_HISTORY_MERGE_DAY_SQL),
    (hi.staff_history_merge_days_job, hi.STAFF_HISTORY_MERGE_DAYS_SQL),
    (hi.staff_current_end_job, hi.STAFF_CURRENT_END_SQL),
    (hi.staff_history_as_of_job, hi.STAFF_HISTORY_AS_OF_SQL),
    (hi.loan_schedule_history_job, hi.LOAN_SCHEDULE_HISTORY_SQL),
    (hi.loan_schedule_merge_day_job, hi.LOAN_SCHEDULE_MERGE_DAY_SQL),
    (hi.staff_change_log_job, hi.STAFF_CHANGE_LOG_SQL),
    (hi.row_fingerprint_job, hi.ROW_FINGERPRINT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    cols, got = spark_rows(job(spark, base))
    dcols, want = duck_rows(base, sql)
    assert cols == dcols
    assert_same_rows(got, want)


D = dt.date


def _ordered(rows):
    """Rows in a stable order; NULLs sort before values."""
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def _staff(spark, rows):
    schema = ("employee_id bigint, first_name string, last_name string, job_description string, "
              "job_type string, is_remote_employee int, salary int, manager_id bigint, "
              "employment_start_date date, employment_end_date date, snapshot_day date")
    return spark.createDataFrame(rows, schema)


def _row(emp, day, salary=100, manager=None):
    return (emp, "Ann", "Lee", "dev", "full", 0, salary, manager, D(2020, 1, 1), None, day)


def test_changes_gaps_and_returns(spark):
    rows = [_row(1, D(2024, 3, 1)), _row(1, D(2024, 3, 2)), _row(1, D(2024, 3, 3), salary=200),
            _row(1, D(2024, 3, 4)),                   # A -> B -> A opens a third version
            _row(1, D(2024, 3, 6)),                   # a missing day opens a new version
            _row(2, D(2024, 3, 2), manager=None), _row(2, D(2024, 3, 3), manager=7),  # NULL -> value
            _row(2, D(2024, 3, 4), manager=7), _row(2, D(2024, 3, 4), manager=7)]    # exact repeat
    got = sorted((r.employee_id, r.effective_start_date, r.effective_end_date, r.is_first, r.is_last)
                 for r in hi.staff_history_build(_staff(spark, rows)).collect())
    assert got == [
        (1, D(2024, 3, 1), D(2024, 3, 2), 1, 0), (1, D(2024, 3, 3), D(2024, 3, 3), 0, 0),
        (1, D(2024, 3, 4), D(2024, 3, 4), 0, 0), (1, D(2024, 3, 6), D(2024, 3, 6), 0, 1),
        (2, D(2024, 3, 2), D(2024, 3, 2), 1, 0), (2, D(2024, 3, 3), D(2024, 3, 4), 0, 1)]


def test_conflicting_rows_fail(spark):
    rows = [_row(1, D(2024, 3, 1)), _row(1, D(2024, 3, 1), salary=5)]
    with pytest.raises(scd2.ConflictingSnapshotError):
        hi.staff_history_build(_staff(spark, rows))


def test_merge_day_by_day_equals_build_and_replay_is_idempotent(spark, small_dir):
    staff = hi._staff(spark, small_dir)
    days = [r[0] for r in staff.select(hi.DAY).distinct().orderBy(hi.DAY).collect() if r[0]]
    cut = days[len(days) // 2]
    history = hi.staff_history_build(staff.filter(F.col(hi.DAY) < cut)).checkpoint()
    for day in days[len(days) // 2: len(days) // 2 + 3]:
        history = hi.staff_history_merge(history, staff.filter(F.col(hi.DAY) == day)).checkpoint()
    upto = days[len(days) // 2 + 2]
    expected = hi.staff_history_build(staff.filter(F.col(hi.DAY) <= upto))
    assert _ordered(history.collect()) == _ordered(expected.collect())
    again = hi.staff_history_merge(history, staff.filter(F.col(hi.DAY) == upto))
    assert _ordered(again.collect()) == _ordered(history.collect())


def test_intervals_never_overlap(spark, small_dir):
    h = hi.staff_history_build_job(spark, small_dir)
    from pyspark.sql import Window
    w = Window.partitionBy("employee_id").orderBy(scd2.START)
    bad = h.withColumn("prev_end", F.lag(scd2.END).over(w)).filter(F.col(scd2.START) <= F.col("prev_end"))
    assert bad.count() == 0


def test_daily_load_matches_build_and_reruns_cleanly(spark, odd_dir):
    staff = hi._staff(spark, odd_dir)
    table = "staff_test.history"
    loaded = hi.staff_history_daily_load(spark, staff, table=table)
    assert _ordered(loaded.collect()) == _ordered(hi.staff_history_build(staff).collect())
    last = staff.agg(F.max(hi.DAY)).first()[0]
    assert hi.load_staff_day(spark, staff, last, table, "unused") is False
    bad = _staff(spark, [_row(1, D(2030, 1, 1)), _row(1, D(2030, 1, 1), salary=1)])
    with pytest.raises(scd2.ConflictingSnapshotError):
        hi.load_staff_day(spark, bad, D(2030, 1, 1), table, "unused")
    assert spark.table(table).count() == loaded.count()


def test_a_day_leaves_closed_versions_alone(spark, scratch):
    staff = _staff(spark, [_row(1, D(2024, 3, d), salary=d) for d in (1, 2, 3)])
    table = "staff_parts.history"
    hi.staff_history_daily_load(spark, staff, table=table, root=scratch)

    def files(part):
        return set(spark.table(table).filter(F.col("part") == part).inputFiles())

    closed = files("2024-03-02")
    later = _staff(spark, [_row(1, D(2024, 3, 4), salary=4)])
    assert hi.load_staff_day(spark, later, D(2024, 3, 4), table, scratch)
    assert closed and files("2024-03-02") == closed
    rows = spark.table(table).orderBy("salary").collect()
    assert [(r.salary, r.is_first, r.is_last) for r in rows] == [(1, 1, 0), (2, 0, 0), (3, 0, 0), (4, 0, 1)]


def _loans(spark, rows):
    return spark.createDataFrame(rows, "credit_id bigint, due_date date, monthly_payment int, "
                                       "remaining_amount int, snapshot_day date")


def test_merging_a_set_extends_or_replaces_the_current_one(spark):
    june = [D(2022, 6, d) for d in range(1, 6)]
    july, august = D(2022, 7, 1), D(2022, 8, 1)
    before = [(1, july, 10, 90, june[0]), (2, july, 5, 50, june[0]), (2, august, 5, 45, june[0]), (3, july, 1, 1, june[0])]
    same, changed, new = (1, july, 10, 90, june[1]), (2, july, 5, 50, june[1]), (4, july, 7, 7, june[1])
    history = hi.loan_schedule_history(_loans(spark, before))
    merged = hi.loan_schedule_merge(history, _loans(spark, [same, changed, new])).checkpoint()
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        (1, july, 10, 90, june[0], june[1], 1, 1),
        (2, july, 5, 50, june[0], june[0], 1, 0), (2, july, 5, 50, june[1], june[1], 0, 1),
        (2, august, 5, 45, june[0], june[0], 1, 0),
        (3, july, 1, 1, june[0], june[0], 1, 1), (4, july, 7, 7, june[1], june[1], 1, 1)]
    again = hi.loan_schedule_merge(merged, _loans(spark, [same, changed, new]))
    assert sorted(tuple(r) for r in again.collect()) == got


def test_change_log_names_each_changed_attribute(spark):
    rows = [_row(1, D(2024, 3, 1)), _row(1, D(2024, 3, 2), salary=200, manager=7), _row(1, D(2024, 3, 5), salary=200, manager=7)]
    log = hi.staff_change_log(hi.staff_history_build(_staff(spark, rows))).collect()
    assert sorted((r.column_name, r.old_value, r.new_value, r.changed_on) for r in log) == [
        ("manager_id", None, "7", D(2024, 3, 2)), ("salary", "100", "200", D(2024, 3, 2))]


def test_set_versions_follow_the_golden_rules(spark):
    rows = [(1, D(2022, 7, 1), 10, 90, D(2022, 6, 1)), (1, D(2022, 8, 1), 10, 80, D(2022, 6, 1)),
            (1, D(2022, 7, 1), 10, 90, D(2022, 6, 2)), (1, D(2022, 8, 1), 10, 80, D(2022, 6, 2)),
            (1, D(2022, 7, 1), 10, 90, D(2022, 6, 3)), (1, D(2022, 8, 1), 10, 80, D(2022, 6, 3)),
            (1, D(2022, 9, 1), 10, 70, D(2022, 6, 3))]
    df = spark.createDataFrame(rows, "credit_id bigint, due_date date, monthly_payment int, "
                                     "remaining_amount int, snapshot_day date")
    out = scd2.build_set_history(df, ["credit_id"], hi.LOAN_MEMBERS, "snapshot_day").collect()
    first = [r for r in out if r.is_first == 1]
    last = [r for r in out if r.is_last == 1]
    assert len(first) == 2 and {r.effective_end_date for r in first} == {D(2022, 6, 2)}
    assert len(last) == 3 and {r.effective_start_date for r in last} == {D(2022, 6, 3)}


def test_merging_a_day_gathers_no_keys_in_the_driver(spark):
    history = hi.staff_history_build(_staff(spark, [_row(e, D(2024, 3, 1)) for e in range(9)]))
    merged = hi.staff_history_merge(history, _staff(spark, [_row(e, D(2024, 3, 2)) for e in range(3, 12)]))
    assert len(merged.collect()) == 12
    assert "ShuffledHashJoin" in plan_text(merged) and "Broadcast" not in plan_text(merged)
