"""Column expressions: time parsing and bucketing, text cleaning, exact rounding, labels."""

from murmur.functions.labels import argmax_label
from murmur.functions.rounding import half_up_ratio, hundredths, mean_from_hundredths
from murmur.functions.text import (HASHTAG_PATTERN, MENTION_PATTERN, first_reference_id, marked_words,
                                   normalize_place, sanitize_text, tokens)
from murmur.functions.time import (
    format_staging_time,
    parse_iso_time,
    parse_staging_time,
    parse_slice_key,
    slice_key_of,
    time_bucket,
)

__all__ = [
    "HASHTAG_PATTERN",
    "MENTION_PATTERN",
    "argmax_label",
    "first_reference_id",
    "format_staging_time",
    "half_up_ratio",
    "hundredths",
    "marked_words",
    "mean_from_hundredths",
    "normalize_place",
    "parse_iso_time",
    "parse_slice_key",
    "parse_staging_time",
    "sanitize_text",
    "slice_key_of",
    "time_bucket",
    "tokens",
]
