import random
import re
from collections import Counter

from brickyard.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    """Count every window of every text directly."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts with copied passages, runs, periodic parts and odd rows."""
    rng = random.Random(seed)
    word = lambda n: f"w{rng.randrange(n)}"
    passages = [[word(9000) for _ in range(rng.choice([20, 34, 35, 36, 60, 300]))] for _ in range(12)]
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 34, "a " * 36, "b " * 35, "x y " * 40, "x y z " * 90]
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.random()
            if part < 0.35:
                words += rng.choice(passages)
            elif part < 0.45:
                words += [word(3)] * rng.randrange(1, 90)
            elif part < 0.55:
                words += [word(4), word(4)] * rng.randrange(1, 50)
            else:
                words += [word(9000) for _ in range(rng.randrange(80))]
        texts.append(rng.choice([" ", "\n", "   "]).join(words))
    return texts + texts[20:24] + ["é" * 400 + " " + " ".join(passages[5]), "long" * 200]


def run(spark, texts, window=35):
    rows = [(i, t, "kept as is") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    result = remove_repeats(table, window).collect()
    return [(r.n_words, r.n_removed, r.text) for r in sorted(result, key=lambda r: r.doc_id)]


def test_equals_brute_force(spark):
    for seed, window in ((1, 35), (2, 35), (3, 20)):
        texts = made_up_texts(seed)
        assert run(spark, texts, window) == brute_force(texts, window)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"q{i}" for i in range(50))
    rows = [(None, text, "en"), (None, text, "en"), (3, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted((r.n_removed, r.text, r.lang or "") for r in remove_repeats(table).collect())
    assert got == [(0, "", ""), (50, "", "en"), (50, "", "en")]
    assert remove_repeats(table.where("doc_id = 9")).count() == 0


def test_real_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    rows = table.collect()
    want = sorted((r.doc_id, *x) for r, x in zip(rows, brute_force([r.text for r in rows], 35)))
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeats(table).collect())
    assert got == want
