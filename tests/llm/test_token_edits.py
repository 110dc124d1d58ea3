import random

from brickyard.llm import bpe
from brickyard.llm.token_edits import EDIT, PieceCounts, TokenTree, count_after_edits, index_tokens

PIECES = ["a", "the ", "é", "\n", " ", "   ", "1", "!?", "漢", "🙂", "'s", "'", "\t", " long words in a row ", "x" * 40]


def made_up(rng, n):
    return "".join(rng.choice(PIECES) for _ in range(n))


def test_equals_encoding_anew():
    coder, rng = bpe.encoder(bpe.read_ranks()), random.Random(4)
    for n in (0, 1, 5, 40, 400, 3000):
        for _ in range(12):
            text = made_up(rng, n)
            tree = TokenTree(text, PieceCounts(coder))
            for _ in range(25):
                at, removed, new = rng.randrange(len(text) + 2), rng.choice([0, 1, 3, 60, 700]), made_up(rng, rng.choice([0, 1, 4, 90]))
                text = text[:at] + new + text[at + removed:]
                tree.edit(at, removed, new)
                assert tree.n_tokens == len(coder.encode(text))
            assert tree.text() == text
            sizes, tokens = tree.leaves()
            assert sizes.tolist() == [len(p) for p in coder.split(text)] and tokens.sum() == tree.n_tokens


def test_long_text_is_not_encoded_again():
    coder = bpe.encoder(bpe.read_ranks())
    tree = TokenTree("some words and more " * 20_000, PieceCounts(coder))
    tree.encoded = 0
    tree.edit(200_000, 3, "X")
    assert tree.encoded < 100


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", [(0, 5, "new text")]), (3, "one two", [(None, None, None), None, (3, 4, "")]), (3, "one two", [])]
    table = spark.createDataFrame(rows, f"doc_id long, text string, edits array<{EDIT}>")
    got = count_after_edits(table, bpe.read_ranks()).collect()
    assert [(r.edited_text, r.tokens_before, r.tokens_after) for r in got] == [("", 0, 0), ("new text", 0, 2), ("one", 2, 1), ("one two", 2, 2)]
    assert count_after_edits(table.where("doc_id = 9"), bpe.read_ranks()).count() == 0
    clashing = count_after_edits(table.selectExpr("*", "7 as piece_chars", "'x' as piece_tokens", "1 as tokens_after"), bpe.read_ranks())
    assert [r.tokens_after for r in clashing.collect()] == [0, 2, 1, 2]


def test_second_batch_encodes_only_edited_places(spark):
    coder, ranks = bpe.encoder(bpe.read_ranks()), bpe.read_ranks()
    texts = ["some words and more " * 5000, "short text", "", None, "short text " + "long" * 300]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    edit = "array(named_struct('at', 7, 'removed', 2, 'inserted', 'X y')) as edits"
    first = count_after_edits(index_tokens(table, ranks).selectExpr("*", edit), ranks)
    second = count_after_edits(first.selectExpr("doc_id", "edited_text as text", "piece_chars", "piece_tokens", edit), ranks)
    for batch in (first, second):
        for row in batch.collect():
            assert row.reencoded_chars < 40
            assert row.tokens_after == len(coder.encode(row.edited_text))
    # Leaves of another text are not used.
    wrong = index_tokens(table, ranks).selectExpr("doc_id", "text || ' longer' as text", "piece_chars", "piece_tokens", edit)
    assert all(r.tokens_after == len(coder.encode(r.edited_text)) for r in count_after_edits(wrong, ranks).collect())
