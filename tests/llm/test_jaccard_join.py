import random
import re

import numpy as np

from brickyard.llm import components, jaccard_join
from brickyard.llm.components import connected_components
from brickyard.llm.jaccard_join import keep_one_of_each, similar_documents
from brickyard.llm.signature_tree import link_similar, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    """Compare all pairs, then spread the smallest id along the links."""
    sets = [shingles(t, width) for _, t in rows]
    label = [i for i, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def made_up_rows(seed):
    """Invented texts: originals, copies with a few edits, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(40)]
    bases = [[word() for _ in range(rng.choice([2, 3, 5, 20, 60, 200]))] for _ in range(40)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Lone"), (904, "lone"), (905, "a b c"), (906, "A B C"), (907, "é É")]
    for i in range(260):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(0, 6)):
            words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words + passage * (i % 3 == 0))))
    return rows


def test_equals_brute_force(spark, monkeypatch):
    for seed, width, percent, block in ((1, 4, 85, 400_000), (2, 5, 80, 3_000)):
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
        rows = made_up_rows(seed)
        table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_shingles string")
        got = similar_documents(table.repartition(3), width, percent).collect()
        assert sorted(tuple(r) for r in got) == brute_force(rows, width, percent)


def test_repeated_null_and_no_rows(spark):
    table = spark.createDataFrame([(4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e"), (None, None), (9, "z")],
                                  "doc_id long, text string")
    got = sorted(((r.doc_id or -1), r.component_id or -1) for r in similar_documents(table).collect())
    assert got == [(-1, -1), (-1, 4), (4, 4), (4, 4), (9, 9)]
    assert similar_documents(table.where("doc_id = 1")).count() == 0
    kept = {(r.doc_id, r.text) for r in keep_one_of_each(table).collect()}
    assert kept == {(None, None), (4, "a b c d e"), (9, "z")} and keep_one_of_each(table).count() == 3


def test_tree_tests_every_pair_that_matters():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(400) < 0.12, rng.integers(0, 2**63, 400, dtype=np.uint64), base)) for _ in range(90)]
    sets += [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (1, 2, 3000)]
    for percent in (76, 78, 80):
        root = link_similar(sets, percent)
        label = np.arange(len(sets))
        for _ in sets:
            for i in range(len(sets)):
                for j in range(i):
                    if label[i] != label[j] and similar(sets[i], sets[j], percent):
                        label[label == label[i]] = label[j]
        assert len({*zip(root.tolist(), label.tolist())}) == len(set(root.tolist())) == len(set(label.tolist()))


def test_components_of_a_long_path(spark):
    path = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert connected_components(path, "a", "b").where("component <> 0").count() == 0


def test_components_equal_a_walk(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 50)
    rng = np.random.default_rng(9)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 700, (450, 2))] + [(None, 3), (5, None), (8, 8)]
    root = {n: n for link in links[:450] + [(8, 8)] for n in link}
    for _ in range(700):
        for a, b in links[:450]:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(links, "a long, b long").repartition(6)
    got = {r.node: r.component for r in connected_components(table, "a", "b").collect()}
    joined = {a for a, b in links[:450] if a != b} | {b for a, b in links[:450] if a != b}
    assert got == {n: root[n] for n in joined}


def test_equal_sets_alone_link_at_100_percent(spark):
    table = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, "a b c d e g")], "doc_id long, text string")
    assert sorted(r.component_id for r in similar_documents(table, percent=100).collect()) == [1, 1, 3]
