"""Time expressions. All of them are exact about layouts and independent of the session zone
except where they format a wall-clock string, which callers do in a UTC session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.schemas import SLICE_KEY_FORMAT, STAGING_TIME_FORMAT

# yyyy-MM-ddTHH:mm:ss, an optional fraction, and Z or a +HH:MM / -HH:MM offset.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_time(c: Column | str) -> Column:
    """The search service's ISO-8601 post time as a TIMESTAMP, or NULL.

    The fraction is optional and kept to microseconds (longer fractions are cut).
    Anything not in the layout, or with out-of-range fields, gives NULL.
    """
    s = _col(c)
    whole = F.regexp_extract(s, ISO_PATTERN, 1)
    frac = F.regexp_extract(s, ISO_PATTERN, 2)
    zone = F.regexp_extract(s, ISO_PATTERN, 3)
    micros = F.rpad(F.substring(F.concat(F.lit("0"), F.substring(frac, 2, 6)), 2, 6), 6, "0")
    normal = F.concat(whole, F.lit("."), micros, zone)
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(s.rlike(ISO_PATTERN), parsed)


def format_staging_time(c: Column | str) -> Column:
    """A timestamp in the staging layout ``yyyy/MM/dd-HH:mm:ss``; fractions are cut."""
    return F.date_format(_col(c), STAGING_TIME_FORMAT)


def parse_staging_time(c: Column | str) -> Column:
    """A staging string read exactly as ``yyyy/MM/dd-HH:mm:ss`` (UTC), else NULL.

    A value is accepted only if formatting the parsed time gives it back. In UTC all do that
    parse and have the layout's length; other zones skip hours, so there each value is formatted.
    """
    s = _col(c)
    ts = F.try_to_timestamp(s, F.lit(STAGING_TIME_FORMAT))
    sure = (F.current_timezone() == "UTC") & (F.length(s) == 19)
    return F.when(sure | (F.date_format(ts, STAGING_TIME_FORMAT) == s), ts)


def time_bucket(c: Column | str, seconds: int) -> Column:
    """Floor a timestamp to an epoch-aligned tumbling window of ``seconds``."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(int(seconds))))


def slice_key_of(c: Column | str) -> Column:
    """The minute-precision key ``yyyyMMddHHmm`` of a slice start."""
    return F.date_format(_col(c), SLICE_KEY_FORMAT)


def parse_slice_key(c: Column | str) -> Column:
    """The slice start a ``yyyyMMddHHmm`` key names, or NULL."""
    s = _col(c)
    ts = F.try_to_timestamp(s, F.lit(SLICE_KEY_FORMAT))
    return F.when(F.date_format(ts, SLICE_KEY_FORMAT) == s, ts)
