"""Two-phase row numbering against a plain global row_number, on rows built here."""

from pyspark.sql import Window, functions as F

from brickyard.operators.numbering import number_rows


def test_numbers_match_a_global_window_and_carry_the_total(spark):
    # Odd rows on purpose: NULL keys and repeated keys, made unique only by the copy
    # number, spread over more partitions than some ranges hold.
    base = [(None, 3), (None, 1), (5, 2), (5, 1), (-2, 9), (0, 0), (7, 4), (7, 5), (1, 1)]
    rows = [(k, t, copy) for copy in range(3) for k, t in base]
    df = spark.createDataFrame(rows, "k int, t int, copy int")
    order = [F.col("k"), F.col("t"), F.col("copy")]
    got = number_rows(df.repartition(5), order, "n", start=1, partitions=4, total_col="total")
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))

    def by_number(df):
        return sorted((tuple(r) for r in df.select("k", "t", "copy", "n").collect()), key=lambda r: r[3])

    assert by_number(got) == by_number(want)
    assert {r["total"] for r in got.select("total").collect()} == {len(rows)}


def test_empty_input_numbers_nothing(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, ["k"], "n", total_col="total").count() == 0


def test_rows_dealt_by_the_first_keys_follow_the_whole_order(spark):
    rows = [(k % 5, (k * 7) % 40) for k in range(40)]
    df = spark.createDataFrame(rows, "k int, t int").repartition(5)
    got = number_rows(df, ["k", "t"], "n", start=0, partitions=4, dealt_by=1)
    assert [(r.k, r.t) for r in got.orderBy("n").collect()] == sorted(rows)
    assert sorted(r.n for r in got.collect()) == list(range(40))
