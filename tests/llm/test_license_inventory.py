import pytest

from brickyard.llm.license_inventory import LICENSE_INVENTORY_SQL, license_inventory, license_inventory_job
from tests.rowcompare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_inventory_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    cols, want = duck_rows(base, LICENSE_INVENTORY_SQL)
    got = spark_rows(license_inventory_job(spark, base))
    assert got[0] == cols
    assert_same_rows(got[1], want)


def test_phrases_stand_alone(spark):
    # Made-up texts.
    rows = [("a", "the mit\n\tLICENSE, and CC BY 4.0."), ("a", "SubMIT License"), ("a", "CC BY 4.01 cc by-nc 4.0"), (None, None), (None, "")]
    got = license_inventory(spark.createDataFrame(rows, "source string, text string")).collect()
    assert sorted(tuple(r) for r in got if r.source) == [
        ("a", "CC-BY-4.0", 1, 7), ("a", "CC-BY-NC-4.0", 1, 6), ("a", "MIT", 1, 7), ("a", "none", 1, 2)]
    assert [tuple(r) for r in got if not r.source] == [(None, "none", 2, 0)]
