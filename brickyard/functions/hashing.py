"""Deterministic digests: surrogate keys and seeded orderings."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _text(value: Column | str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(col.cast("string"), F.lit("None"))


def hash_key(a: Column | str, tag: str, b: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``a + tag + b``.

    Integers are written in decimal and NULL as ``None``; the tag keeps its spaces,
    so ``hash_key("host_id", " host ", F.lit(1))`` matches a digest of ``"42 host 1"``.
    """
    return F.sha2(F.concat(_text(a), F.lit(tag), _text(b)), 256)


def seeded_digest(seed: int, value: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<value>'``; a reproducible random order key."""
    col = F.col(value) if isinstance(value, str) else value
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
