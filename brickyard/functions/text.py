"""Text cleaning for titles, names and dictionary labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Articles that extracts move behind a colon at the end of a title ("Stem: The").
TITLE_ARTICLES = ["The", "A", "An", "Les", "El", "La"]

_YEAR_SUFFIX = r" \((\d{4})\)$"
_ARTICLE_SUFFIX = r"(?s)^(.*): (" + "|".join(TITLE_ARTICLES) + r")$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed_title(title: Column) -> Column:
    return F.regexp_replace(title, r"\s+$", "")


def title_year(title: Column | str) -> Column:
    """Release year from a trailing `` (yyyy)``; NULL when there is none."""
    t = _trimmed_title(_col(title))
    return F.when(t.rlike(_YEAR_SUFFIX),
                  F.regexp_extract(t, _YEAR_SUFFIX, 1).cast("int"))


def clean_title(title: Column | str) -> Column:
    """Drop the year suffix and move a trailing article to the front.

    ``Matrix: The (1999)`` becomes ``The Matrix``; other colons stay.
    """
    t = _trimmed_title(_col(title))
    stem = F.when(t.rlike(_YEAR_SUFFIX), F.regexp_replace(t, _YEAR_SUFFIX, "")).otherwise(t)
    return F.when(stem.rlike(_ARTICLE_SUFFIX),
                  F.concat(F.regexp_extract(stem, _ARTICLE_SUFFIX, 2), F.lit(" "),
                           F.regexp_extract(stem, _ARTICLE_SUFFIX, 1))).otherwise(stem)


def parse_int_text(text: Column | str) -> Column:
    """Digits (optionally signed, surrounded by white space) as a bigint; NULL for other text and numbers beyond 64 bits."""
    shape = r"^\s*([+-]?\d+)\s*$"
    t = _col(text)
    return F.when(t.rlike(shape), F.regexp_extract(t, shape, 1).try_cast("bigint"))


def leading_part(text: Column | str, separator: str) -> Column:
    """The text before the first ``separator``, trimmed; the whole text when absent."""
    return F.trim(F.substring_index(_col(text), separator, 1))


def is_clean_label(label: Column | str, max_len: int, allow_comma: bool) -> Column:
    """True for dictionary labels worth keeping.

    A label is junk when its first character is not an ASCII letter, when it contains
    ``https`` or is longer than ``max_len`` characters, and (unless allowed) when it
    contains a comma. The empty label is kept.
    """
    c = _col(label)
    ok = ~c.rlike(r"^[^A-Za-z]") & ~c.contains("https") & (F.length(c) <= max_len)
    if not allow_comma:
        ok = ok & ~c.contains(",")
    return ok
