"""Wins by two of three orders against comparing every pair."""

import random

import pytest
from pyspark.sql import functions as F

from brickyard.operators import dominance


@pytest.mark.parametrize("block_digits", [16, 2])
def test_equals_all_pairs(spark, monkeypatch, block_digits):
    monkeypatch.setattr(dominance, "BLOCK_DIGITS", block_digits)
    draw = random.Random(8)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), *[draw.randrange(9) for _ in range(3)]) for i in range(150)]
    table = spark.createDataFrame(rows, "id long, pool int, a int, b int, c int")
    got = dominance.majority_wins(table, "pool", "id", [[-F.col(c)] for c in "abc"]).collect()
    ahead = lambda x, y: sum((-x[k], x[0]) < (-y[k], y[0]) for k in (2, 3, 4)) >= 2
    want = {(r[1], r[0]): sum(ahead(r, s) for s in rows if s[1] == r[1] and s is not r) for r in rows}
    assert {(r.pool, r.id): r.wins for r in got} == want


def test_one_row_and_none(spark):
    table = spark.createDataFrame([(7, 1, 5)], "id long, pool int, a int")
    orders = [[F.col("a")]] * 3
    assert [tuple(r) for r in dominance.majority_wins(table, "pool", "id", orders).collect()] == [(1, 7, 0)]
    assert dominance.majority_wins(table.where("id = 1"), "pool", "id", orders).count() == 0
