"""Whole-row and measure helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NULL_TOKEN = "used_to_be_null"
FINGERPRINT_SEPARATOR = "||"


def fingerprint(cols: list[str]) -> Column:
    """Values as text joined by ``||``, a NULL written as ``used_to_be_null``."""
    return F.concat_ws(FINGERPRINT_SEPARATOR,
                       *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols])


def clamp_non_negative(col: Column | str) -> Column:
    """NULL, NaN and negative values become 0, keeping the column's type."""
    c = F.col(col) if isinstance(col, str) else col
    zero = F.lit(0).cast("int")
    bad = c.isNull() | (c < 0)
    return F.when(bad | F.isnan(c.cast("double")), zero).otherwise(c)


def plain_number(col: Column | str) -> Column:
    """Text holding a plain decimal number as a double, anything else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), c.try_cast("double"))
