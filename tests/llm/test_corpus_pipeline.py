"""All stages of the corpus pipeline over small made-up texts."""

import random

import corpus_pipeline

EXTRA = ["toxicity", "n_words", "n_removed", "size", "threshold", "tilt", "copies", "row_key", "band"]


def write_corpus(spark, folder):
    draw = random.Random(2)

    def prose(n):
        return " ".join(f"word{draw.randrange(3000)}" for _ in range(n))

    passage = prose(60)
    rows = [(i, prose(80) + (" vile insult " * 4 if i % 9 == 0 else ""), "ab"[i % 2]) for i in range(300)]
    rows += [(300 + i, rows[1][1], "a") for i in range(20)]                       # copies of document 1
    rows += [(400 + i, f"{prose(200)} {passage} {prose(200)}", None) for i in range(4)]
    rows += [(500, None, "a"), (501, "", None), (502, "one", "b"), (503, "é 漢 🙂 " * 9000, "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "length(text) as n_chars", *[f"concat('{c}', doc_id) as {c}" for c in EXTRA])
    table.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 9 == 0)) for i in range(0, 300, 2)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return table, passage


def test_every_stage_takes_effect_and_keeps_columns(spark, scratch):
    docs, passage = write_corpus(spark, scratch)
    before = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before[name] = docs
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == before[name].columns
        for row in docs.select("doc_id", *EXTRA).distinct().collect():
            assert list(row)[1:] == [f"{c}{row.doc_id}" for c in EXTRA]
    ids = {name: {r.doc_id for r in table.select("doc_id").collect()} for name, table in before.items()}
    toxic = {i for i in range(300) if i % 9 == 0}
    assert ids["toxicity"] - ids["near_duplicates"] == toxic
    assert ids["near_duplicates"] - ids["repeated_passages"] == set(range(300, 320))
    assert before["source_mix"].where(f"contains(text, '{passage[:200]}')").count() == 0
    assert before["source_mix"].where("n_chars <> length(text)").count() == 0


def test_run_and_empty_table(spark, scratch):
    docs, _ = write_corpus(spark, scratch)
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.columns == ["doc_id", "source", "n_tokens", "token_ids"]
    assert tokens.where("n_tokens <> size(token_ids)").count() == 0 and tokens.where("n_tokens > 50").count() > 100
    docs.where("doc_id < 0").write.parquet(f"{scratch}/empty/documents.parquet")
    spark.read.parquet(f"{scratch}/labels.parquet").write.parquet(f"{scratch}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
