import random

import tiktoken

from brickyard.llm import bpe

PIECES = ["a", "the", "é", "\n", " ", "  ", "\x1c", "\x85", "1", "½", "!", "漢", "🙂", "'s", "​", "ab", "\t", "́", "<|endoftext|>"]


def reference(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.encoder(ranks).ranks, special_tokens={})


def test_equals_library(spark, odd_dir):
    ranks, rng = bpe.read_ranks(), random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["ab" * 30_000, " " * 50_000, "".join(rng.choice("abcdefgh") for _ in range(50_000)), "", None]
    texts += [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = bpe.decode_ids(bpe.encode_texts(table, ranks), ranks).collect()
    library = reference(ranks)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_no_rows(spark):
    ranks = bpe.read_ranks()
    table = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_ids(bpe.encode_texts(table, ranks), ranks).count() == 0
