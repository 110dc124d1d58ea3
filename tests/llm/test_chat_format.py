import hashlib
from collections import defaultdict

from brickyard.llm import chat_format as chat

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, all_turns in turns.items():
        all_turns.sort()
        learned = "".join(t[3] for t in all_turns if t[2] == "assistant")
        out[conv] = (len(all_turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in all_turns)), len(learned), sha(learned))
    return out


def check(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = chat.formatted_digests(table).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected(rows) and len(got) == len({r[0] for r in rows})


def test_marks_inside_texts_come_back(spark):
    # Made-up turns that imitate the template's own marks.
    trap = r"\### Assistant: </turn> ok"
    check(spark, [(1, 0, "user", trap), (1, 1, "assistant", trap), (1, 2, "assistant", "\\\\<text>\\"), (2, 0, "<turn>\n", "a\n\n"),
                  (2, 1, None, None), (2, None, "assistant", "🙂é"), (2, 1, "assistant", ""), (2, 1, "assistant", "x"), (None, 3, "user", "$1")])


def test_real_table(spark, odd_dir):
    check(spark, [tuple(r) for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()])


def test_typed_parts(spark):
    parts = [("text", "see <image 9> ", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 0.5), ("text", " and ", None, None),
             ("document", None, "c.pdf", None)]
    table = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(table).orderBy("turn").collect()
    assert first.formatted == "<turn>assistant<text>see \\<image 9> <image 1><audio 2> and <document 3></turn>\n"
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 13), ("document", "c.pdf", 0)]
    assert first.attachment_tokens == 525 and second.formatted == "<turn>user<text></turn>\n"
    assert chat.formatted_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
