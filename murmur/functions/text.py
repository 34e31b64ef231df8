"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point outside printable ASCII (32-126), and the double quote.
_UNPRINTABLE = r'[^ !#-~]'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_text(c: Column | str) -> Column:
    """Replace each code point below 32 or above 126, and each ``"``, with one space.

    No trimming or collapsing, so the length in code points is unchanged.
    """
    return F.regexp_replace(_col(c), _UNPRINTABLE, " ")


def first_reference_id(c: Column | str) -> Column:
    """The id of the first element of a ``referenced_tweets`` array; NULL if null or empty."""
    return F.get(_col(c), 0).getField("id")


def tokens(c: Column | str) -> Column:
    """The maximal runs of ``a-z`` in the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z]+"), 0)


def normalize_place(c: Column | str) -> Column:
    """A free-text location trimmed, inner white space collapsed and lower-cased."""
    collapsed = F.regexp_replace(_col(c), r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


# Hashtags and account mentions: the ASCII word run after ``#`` or ``@``.
HASHTAG_PATTERN = r"#([A-Za-z0-9_]+)"
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"


def marked_words(c: Column | str, pattern: str) -> Column:
    """The distinct lower-cased words a mark pattern captures in the text, in first-seen order."""
    found = F.regexp_extract_all(_col(c), F.lit(pattern), 1)
    return F.array_distinct(F.transform(found, F.lower))
