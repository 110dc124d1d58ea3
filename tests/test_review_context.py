"""Reviews in context against SQL over the extracts, and the as-of lookup by hand."""

import pytest

from brickyard.operators.as_of import look_up_as_of
from brickyard.plans import review_context as rc
from tests.rowcompare import assert_same_rows, duck_rows, plan_text, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    cols, got = spark_rows(rc.reviews_in_context_job(spark, base))
    dcols, want = duck_rows(base, rc.REVIEWS_IN_CONTEXT_SQL)
    assert cols == dcols and want
    assert_same_rows(got, want)


def test_latest_by_then_or_else_earliest(spark):
    versions = spark.createDataFrame([("a", 3, "x", None), ("a", 5, None, 1), ("b", 9, "z", 2), (None, 1, "n", 3)],
                                     "k string, began int, name string, n int")
    asked = spark.createDataFrame([("a", t) for t in (1, 3, 4, 5, 8, 8)] + [("b", 8), ("c", 8), (None, 8)], "k string, at int")
    got = sorted((tuple(r) for r in look_up_as_of(asked, versions, "k", "at", "began", ["name", "n"]).collect()), key=str)
    assert got == sorted([("a", 1, "x", None, False), ("a", 3, "x", None, True), ("a", 4, "x", None, True), ("a", 5, None, 1, True),
                          ("a", 8, None, 1, True), ("a", 8, None, 1, True), ("b", 8, "z", 2, False), ("c", 8, None, None, False),
                          (None, 8, None, None, False)], key=str)


def test_lookup_shuffles_once_and_leaves_null_keys_and_times_unanswered(spark):
    versions = spark.createDataFrame([("a", 3, "x"), ("a", None, "w"), (None, 1, "n")], "k string, began int, name string")
    asked = spark.createDataFrame([("a", 4, 1), ("a", None, 2), (None, 4, 3), (None, None, 4)], "k string, at int, row int")
    found = look_up_as_of(asked, versions, "k", "at", "began", ["name"])
    assert plan_text(found).count("Exchange") == 1
    assert_same_rows(spark_rows(found)[1], [("a", 4, 1, "x", True), ("a", None, 2, None, False), (None, 4, 3, None, False),
                                            (None, None, 4, None, False)])
