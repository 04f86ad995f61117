"""Reusable column expressions (text, dates, numbers, keys)."""

from inspectra.functions.numeric import mean_1dp, percent_1dp, round_ratio_1dp
from inspectra.functions.text import (
    blank_to,
    collapse_ws,
    feed_day,
    feed_date_text,
    is_blank,
    is_number,
    normalized_date_text,
    strip_ws,
    title_words,
    to_double,
    to_smallint,
    trim_spaces,
    type_key,
)

__all__ = [
    "blank_to",
    "collapse_ws",
    "feed_day",
    "feed_date_text",
    "is_blank",
    "is_number",
    "mean_1dp",
    "normalized_date_text",
    "percent_1dp",
    "round_ratio_1dp",
    "strip_ws",
    "title_words",
    "to_double",
    "to_smallint",
    "trim_spaces",
    "type_key",
]
