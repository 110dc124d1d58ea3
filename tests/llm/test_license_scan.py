import pytest

from brickyard.llm.license_scan import NOTICES, read_license_texts, scan_licenses


def found(row):
    return [(x.license, row.text[x.start:x.end]) for x in row.licenses]


def test_notices_with_changes(spark):
    # Made-up texts around real notices.
    apache, gpl = NOTICES["Apache-2.0"][0][0], NOTICES["GPL-3.0"][1][0]
    rows = [f"Schöner Text.\n{apache}\nEnde", f"{apache} {gpl}", "this WORK is licensed under the new gnu general public license version 3",
            "Licensed under the sea.", "Licensed under the Apache License,", None, "", "the MIT License"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, licenses string")
    got = scan_licenses(table).collect()
    assert found(got[0]) == [("Apache-2.0", apache)] and got[0].licenses[0].coverage == 1
    assert found(got[1]) == [("Apache-2.0", apache), ("GPL-3.0", gpl)]
    assert found(got[2]) == [("GPL-3.0", rows[2])]
    assert [r.licenses for r in got[3:]] == [[]] * 5
    assert scan_licenses(table.where("doc_id = 99")).count() == 0
    assert scan_licenses(table, {}).count() == len(rows)


def test_every_planted_line(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for row in scan_licenses(documents).select("text", "licenses").collect():
        lines = [n for name, texts in NOTICES.items() for t, _ in texts for n in [name] * (row.text or "").count(t)]
        assert sorted(x.license for x in row.licenses) == sorted(lines)


NAMED = {
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
    "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
    "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
    "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
    "Licensed under the Apache License, Version 3.0.": [],
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": ["GPL-2.0"],
}


def test_name_variant_and_version_match_exactly(spark):
    table = spark.createDataFrame([(text,) for text in NAMED], "text string")
    assert {r.text: [x.license for x in r.licenses] for r in scan_licenses(table).collect()} == NAMED


def test_whole_licences_with_changes(spark):
    texts = read_license_texts()
    if not texts:
        pytest.skip("this system keeps no licence texts")
    rows = []
    for name, [(text, _)] in texts.items():
        words = text.split()
        words[::9] = ["changed"] * len(words[::9])
        rows += [(name, "Made-up beginning. " + text + " and end"), (name, " ".join(words)), (None, " ".join(words[:len(words) // 2]))]
    table = spark.createDataFrame(rows, "name string, text string").repartition(4)
    for row in scan_licenses(table, texts).collect():
        assert [x.license for x in row.licenses] == ([row.name] if row.name else []), (row.name, row.licenses)
