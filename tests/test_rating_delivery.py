import math

import pytest
from pyspark.errors import NumberFormatException, SparkRuntimeException

from brickyard.plans import rating_delivery as rd


def _deliver(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines))


def test_delivery_is_added_once(spark, tmp_path):
    inbox, root, table = tmp_path / "inbox", str(tmp_path / "tables"), "rating_deliveries.once"
    first = [(1, 7, 4.0, "1/2/2019 3:04:05"), (2, 7, None, "1/2/2019 3:04:05"), (1, 8, 1.0, "1/2/2018 3:04:05")]
    rd.start_ratings(spark, spark.createDataFrame(first, "user_id long, movie_id long, rating double, created_at string"), table, root)
    _deliver(inbox, "ratings-1.csv", '3,7,2.0,"12/31/2019 0:00:00"', '3,7,2.0,"12/31/2019 0:00:00"', "4,9,NaN,never", "4,9,1,\\N")
    _deliver(inbox, "readme.txt", "not,a rating")
    want = {(7, 2019): (2, 4.0, 8 / 3), (9, None): (2, None, math.nan)}
    for _ in range(2):
        got = {(r.movie_id, r.year): (r.rows_added, r.old_avg, r.new_avg) for r in rd.load_ratings(spark, str(inbox), table, root).collect()}
        assert got.keys() == want.keys() and got[7, 2019] == pytest.approx(want[7, 2019])
        assert got[9, None][:2] == (2, None) and math.isnan(got[9, None][2])
        assert spark.table(table).count() == 7


def test_unreadable_number_adds_nothing(spark, tmp_path):
    inbox, root, table = tmp_path / "inbox", str(tmp_path / "tables"), "rating_deliveries.broken"
    rd.start_ratings(spark, spark.createDataFrame([], "user_id long, movie_id long, rating double, created_at string"), table, root)
    _deliver(inbox, "ratings.csv", "1,2,3.5,\\N", "one,2,3.5,\\N")
    with pytest.raises((SparkRuntimeException, NumberFormatException)):
        rd.load_ratings(spark, str(inbox), table, root)
    assert spark.table(table).count() == 0
