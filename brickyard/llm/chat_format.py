"""Format chat turns with typed content as marked text, and read it back.

A turn's content is a list of parts: text, images, audio clips and documents. One visitor
per type turns a part into template text. Attachments become numbered placeholders; their
references and the tokens that they will expand to are kept beside the text.

Template of a turn: ``<turn>role<text>content</turn>`` and a line break. In roles and
texts a backslash precedes every ``<`` and every backslash, so no text can pass for a mark
and the original comes back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

PART = "struct<type:string,text:string,reference:string,extent:double>"
# What one unit of an attachment's extent expands to: a tile of an image, a second of
# audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1000}


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _visit_text(part: Column, number: Column) -> Column:
    return escape(part["text"])


def _visit_attachment(part: Column, number: Column) -> Column:
    return F.concat(F.lit("<"), part["type"], F.lit(" "), number.cast("string"), F.lit(">"))


VISITORS = {"text": _visit_text} | dict.fromkeys(TOKENS_PER_UNIT, _visit_attachment)


def _flatten(parts: Column) -> Column:
    """Visit all parts in order; attachments are numbered from 1."""
    def visit(part: Column, i: Column) -> Column:
        number = F.size(F.filter(F.slice(parts, F.lit(1), i + 1), lambda p: p["type"] != "text"))
        out = F.raise_error(F.concat(F.lit("unknown part type: "), F.coalesce(part["type"], F.lit("null"))))
        for kind, visitor in VISITORS.items():
            out = F.when(part["type"] == kind, visitor(part, number)).otherwise(out)
        return out
    return F.array_join(F.transform(parts, visit), "")


def text_part(text: Column) -> Column:
    """Content that is one text."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                    F.lit(None).cast("double").alias("extent"))
    return F.array(part)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of :data:`PART`).

    Returns per turn ``conv_id``, ``turn``, ``formatted``, the range ``loss_start`` to
    ``loss_end`` of the characters to learn from (the content of assistant turns, else
    empty), ``attachments`` (type, reference, tokens; in order) and ``attachment_tokens``.
    A conversation is its turns' text in order. Null roles, contents and texts are empty;
    an unknown part type is an error. Other columns are ignored; repeated rows stay.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    count = lambda p: F.ceil(F.coalesce(p["extent"], F.lit(0.0)) * F.coalesce(
        *[F.when(p["type"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()])).cast("long")
    attached = F.transform(F.filter(parts, lambda p: p["type"] != "text"), lambda p: F.struct(
        p["type"].alias("type"), p["reference"].alias("reference"), count(p).alias("tokens")))
    head = F.concat(F.lit("<turn>"), escape(F.col("role")), F.lit("<text>"))
    flat = turns.select("conv_id", "turn", "role", head.alias("head"), _flatten(parts).alias("content"), attached.alias("attachments"))
    start = F.length("head")
    learned = F.when(F.col("role") == "assistant", F.length("content")).otherwise(0)
    return flat.select("conv_id", "turn", F.concat("head", "content", F.lit("</turn>\n")).alias("formatted"),
                       start.alias("loss_start"), (start + learned).alias("loss_end"), "attachments",
                       F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns back: ``role``, ``text`` and ``learned``, the text under the loss mask."""
    mark = r"(?s)^<turn>((?:[^\\<]|\\.)*+)<text>(.*)</turn>\n$"
    learned = F.substr("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select("conv_id", "turn", F.length("formatted").alias("formatted_chars"),
                            *[unescape(F.regexp_extract("formatted", mark, i)).alias(name) for i, name in ((1, "role"), (2, "text"))],
                            unescape(learned).alias("learned"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation the number of turns and digests of its texts, from :func:`read_turns`.

    Turns with equal numbers are taken by role and text. A task holds one row at a time,
    so the length of a conversation does not matter.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv, role, text, learned, chars in zip(*(batch[c].to_pylist() for c in
                                                          ("conv_id", "role", "text", "learned", "formatted_chars"))):
                if now is None or now[0] != conv:
                    if now:
                        done.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += chars
            if len(done) > 5000:
                yield table(done)
                done = []
        if now:
            yield table([*done, now])

    def table(rows: list) -> pa.RecordBatch:
        columns = zip(*((c, n, t.hexdigest(), k, s.hexdigest(), f) for c, n, t, k, s, f in rows))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and report on what reads back from the output."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    return digest_conversations(read_turns(format_turns(turns)))
