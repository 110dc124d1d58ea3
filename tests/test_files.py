"""Readers of delivered text files."""

import os

import pytest

from brickyard.sources.files import scan_delivery

SCHEMA = "id bigint, name string, day date"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        out.write(text)


def test_delivery_is_read_by_position_and_name(spark, scratch):
    # Made-up rows with every mark that the text form must carry.
    write(scratch, "people-1.csv", '1,"a, ""b""\nc",2024-01-02\n2,"",\\N\n')
    write(scratch, "people-2.csv", "3,\\N,2024-01-03\n")
    write(scratch, "readme.txt", "not a row of this table\n")
    got = scan_delivery(spark, scratch, "people*.csv", SCHEMA).orderBy("id").collect()
    assert [(r.id, r.name, str(r.day)) for r in got] == [
        (1, 'a, "b"\nc', "2024-01-02"), (2, "", "None"), (3, None, "2024-01-03")]


@pytest.mark.parametrize("line", ["4,short\n", "five,x,2024-01-01\n"])
def test_malformed_rows_fail(spark, scratch, line):
    write(scratch, "people-1.csv", "1,fine,2024-01-02\n" + line)
    with pytest.raises(Exception, match="MALFORMED"):
        scan_delivery(spark, scratch, "people*.csv", SCHEMA).collect()
