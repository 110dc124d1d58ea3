"""Column -> Column helpers built only from native Spark expressions."""

from brickyard.functions.dates import (
    parse_compact_date, parse_day_month_year, parse_mdy_date, parse_mdy_timestamp)
from brickyard.functions.hashing import hash_key, seeded_digest
from brickyard.functions.rows import clamp_non_negative, fingerprint, plain_number
from brickyard.functions.text import (
    clean_title, is_clean_label, leading_part, parse_int_text, title_year)

__all__ = [
    "parse_compact_date", "parse_day_month_year", "parse_mdy_date", "parse_mdy_timestamp",
    "hash_key", "seeded_digest", "clamp_non_negative", "fingerprint", "plain_number",
    "clean_title", "is_clean_label", "leading_part", "parse_int_text", "title_year",
]
