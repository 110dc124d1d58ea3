from brickyard.llm.mixing import mix_sources, repeat_documents


def fair_targets(sizes: dict, weights, share, most) -> dict:
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > most * sizes[s]}
        if not above:
            return out | {s: weight[s] * level for s in free}
        out |= {s: float(most * sizes[s]) for s in above}
        left -= sum(out[s] for s in above)
        free -= above
    return out


def check(rows):
    sizes, targets, taken, largest = {}, {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size
    want = fair_targets(sizes, (5, 2, 1), 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) <= 1e-6 * max(1, want[r.source])
    return {s: abs(taken[s] - want[s]) / max(1, want[s]) for s in want}


def test_targets_and_words(spark):
    rows = []
    for i in range(4000):
        source = [None, "b", "a", "Z", "é", "a", "a"][i % 7]
        words = 1 + (i * 7919) % 300 + (4000 if i % 211 == 0 else 0)
        rows.append((i, " ".join(["w"] * words), source, "clash"))
    rows += [(-1, None, "a", None), (-2, "", "only empty", None), (-3, " \n", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    first = mix_sources(table).collect()
    assert len(first) == len(rows)
    assert max(check(first).values()) < 0.005
    again = mix_sources(table.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in first} == {(r.doc_id, r.taken) for r in again}
    repeated = repeat_documents(table)
    assert repeated.columns == table.columns
    assert repeated.count() == sum(r.copies for r in first)
    assert repeat_documents(table.selectExpr("*", "doc_id as threshold", "1 as tilt")).where("threshold <> doc_id").count() == 0


def test_odd_and_small_tables(spark, odd_dir, small_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = mix_sources(documents).collect()
    assert len(rows) == documents.count()
    assert max(check(rows).values()) < 0.05
    assert mix_sources(documents.where("doc_id = -5")).count() == 0
    check(mix_sources(spark.read.parquet(f"{small_dir}/documents.parquet")).collect())
