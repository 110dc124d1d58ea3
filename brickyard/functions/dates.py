"""Date and timestamp parsing that never fails a job.

Extract dates are text. Each parser first checks the exact shape with a regular
expression and only then parses, so ISO dates, padded junk or empty text become NULL
instead of being half-understood, and impossible dates (2/30/1991) become NULL through
``try_to_date``. ANSI mode stays on for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _guarded(col: Column, shape: str, parsed: Column) -> Column:
    return F.when(col.rlike(shape), parsed)


def parse_mdy_date(col: Column) -> Column:
    """Month/day/four-digit year, one or two digits for month and day."""
    return _guarded(col, r"^\d{1,2}/\d{1,2}/\d{4}$", F.try_to_date(col, "M/d/yyyy"))


def parse_mdy_timestamp(col: Column, seconds: bool = True) -> Column:
    """``M/d/yyyy H:mm[:ss]``: one- or two-digit month, day and 0-23 hour."""
    if seconds:
        shape, fmt = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$", "M/d/yyyy H:mm:ss"
    else:
        shape, fmt = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "M/d/yyyy H:mm"
    return _guarded(col, shape, F.try_to_timestamp(col, F.lit(fmt)))


def parse_compact_date(col: Column) -> Column:
    """``yyyyMMdd``."""
    return _guarded(col, r"^\d{8}$", F.try_to_date(col, "yyyyMMdd"))


def parse_day_month_year(col: Column) -> Column:
    """``d-MMM-yy`` such as ``5-Mar-24``; two-digit years mean 20yy."""
    return _guarded(col, r"^\d{1,2}-[A-Z][a-z]{2}-\d{2}$", F.try_to_date(col, "d-MMM-yy"))
