"""Row selection over staged posts: topic terms, time ranges and the slice schedule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.time import (
    format_staging_time,
    parse_slice_key,
    parse_staging_time,
    slice_key_of,
    time_bucket,
)
from murmur.schemas import ISO_BOUND_FORMAT, SLICE_SECONDS


def to_utc(value: str | datetime) -> datetime:
    """A bound given as ISO text or datetime, as an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def keyword_filter(staging: DataFrame, terms: Sequence[str] = ("heatwave",)) -> DataFrame:
    """Rows whose lower-cased text contains every lower-cased term as a substring."""
    cond = F.lit(True)
    for term in terms:
        cond = cond & F.lower(F.col("text")).contains(term.lower())
    return staging.where(cond)


def time_range_filter(staging: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Rows whose staging time lies in ``[start, end)``; rows without a valid time are dropped.

    Staging times sort like their text, so the same bounds on the text reach the Parquet scan;
    the parsed time then decides.
    """
    ts = parse_staging_time("created_at")
    first, last = (to_utc(bound).strftime("%Y/%m/%d-%H:%M:%S") for bound in (start, end))
    return staging.where(F.col("created_at").between(first, last)).where((ts >= F.lit(to_utc(start))) & (ts < F.lit(to_utc(end))))


def slice_schedule(spark: SparkSession, start: str | datetime, end: str | datetime,
                   freq_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Slices ``start + k*freq`` for every k with a start ``<= end`` (the end is inclusive).

    Each row has ``slice_start``, ``slice_end``, ``slice_key`` (``yyyyMMddHHmm``) and the ISO
    bounds a search request takes. Empty when ``start > end``. Slices shorter than a minute
    would share keys, so they are rejected.
    """
    if freq_seconds < 60 or freq_seconds % 60:
        raise ValueError("slice length must be a whole number of minutes")
    s, e = to_utc(start), to_utc(end)
    n = 0 if s > e else int((e - s).total_seconds() // freq_seconds) + 1
    base = int(s.timestamp())
    df = spark.range(n).select(
        F.timestamp_seconds(F.lit(base) + F.col("id") * freq_seconds).alias("slice_start"))
    df = df.withColumn("slice_end", F.col("slice_start") + F.make_dt_interval(secs=F.lit(freq_seconds)))
    return df.select(
        "slice_start", "slice_end", slice_key_of("slice_start").alias("slice_key"),
        F.date_format("slice_start", ISO_BOUND_FORMAT).alias("start_time"),
        F.date_format("slice_end", ISO_BOUND_FORMAT).alias("end_time"))


def slice_assign(staging: DataFrame, start: str | datetime, end: str | datetime,
                 freq_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Match each distinct staged (tweet_id, slice_key, created_at) to the schedule slice holding it.

    The range join against the schedule is arithmetic on the time, so it needs no join at
    all: ``start + floor((t - start) / freq) * freq``, kept when it is a scheduled slice.
    """
    s, e = to_utc(start), to_utc(end)
    base = int(s.timestamp())
    n_slices = 0 if s > e else int((e - s).total_seconds() // freq_seconds) + 1
    rows = staging.select("tweet_id", "slice_key", "created_at").distinct()
    secs = F.unix_seconds(parse_staging_time("created_at"))
    k = F.floor((secs - F.lit(base)) / F.lit(freq_seconds))
    assigned = F.timestamp_seconds(F.lit(base) + k * F.lit(freq_seconds))
    out = rows.withColumn("_k", k).where(F.col("_k").isNotNull() & (F.col("_k") >= 0)
                                         & (F.col("_k") < F.lit(n_slices)))
    out = out.withColumn("assigned_slice_key", slice_key_of(assigned))
    return out.select("tweet_id", "slice_key", "created_at", "assigned_slice_key",
                      (F.col("assigned_slice_key") != F.col("slice_key")).alias("is_late"))


def late_posts(staging: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Distinct (tweet_id, slice_key) with a valid time outside ``[slice start, +slice_seconds)``.

    ``created_ts`` is the smallest such time and ``lag_seconds`` the slice start minus it.
    """
    ts = parse_staging_time("created_at")
    start = parse_slice_key("slice_key")
    rows = staging.select("tweet_id", "slice_key", ts.alias("created_ts"), start.alias("_start"))
    outside = rows.where(F.col("created_ts").isNotNull() & (
        F.col("_start").isNull()
        | (F.col("created_ts") < F.col("_start"))
        | (F.unix_seconds("created_ts") >= F.unix_seconds("_start") + slice_seconds)))
    g = outside.groupBy("tweet_id", "slice_key").agg(
        F.min("created_ts").alias("created_ts"), F.first("_start").alias("_start"))
    lag = F.floor((F.unix_micros("_start") - F.unix_micros("created_ts")) / F.lit(1_000_000))
    return g.select("tweet_id", "slice_key", "created_ts", lag.cast("long").alias("lag_seconds"))


def time_bucket_rows(staging: DataFrame, seconds: int = 900) -> DataFrame:
    """Each staged row's parsed time and its epoch-aligned window (NULL when the time is invalid)."""
    ts = parse_staging_time("created_at")
    return staging.select("tweet_id", ts.alias("created_ts"),
                          time_bucket(ts, seconds).alias("window_time"))


def parse_staging_rows(staging: DataFrame) -> DataFrame:
    """Each staged row with its staging time parsed exactly."""
    return staging.select("tweet_id", "slice_key", "created_at",
                          parse_staging_time("created_at").alias("created_ts"))


__all__ = ["format_staging_time", "keyword_filter", "late_posts", "parse_staging_rows",
           "slice_assign", "slice_schedule", "time_bucket_rows", "time_range_filter"]


KEYWORD_FILTER_SQL = """
SELECT * FROM staged_posts WHERE contains(lower(text), 'heatwave')"""

STAGING_TS_SQL = """CASE WHEN strftime(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S'), '%Y/%m/%d-%H:%M:%S')
                  = created_at THEN try_strptime(created_at, '%Y/%m/%d-%H:%M:%S') END"""

TIME_RANGE_FILTER_SQL = f"""
SELECT * FROM staged_posts
WHERE {STAGING_TS_SQL} >= TIMESTAMP '2026-05-06 00:00:00'
  AND {STAGING_TS_SQL} < TIMESTAMP '2026-05-07 00:00:00'"""

PARSE_STAGING_TIME_SQL = f"""
SELECT tweet_id, slice_key, created_at, {STAGING_TS_SQL} AS created_ts FROM staged_posts"""

TIME_BUCKET_SQL = f"""
WITH p AS (SELECT tweet_id, {STAGING_TS_SQL} AS created_ts FROM staged_posts)
SELECT tweet_id, created_ts,
       make_timestamp((CAST(floor(epoch(created_ts)) AS BIGINT)
         - ((CAST(floor(epoch(created_ts)) AS BIGINT) % 900) + 900) % 900) * 1000000) AS window_time
FROM p"""

SLICE_ASSIGN_SQL = f"""
WITH d AS (SELECT DISTINCT tweet_id, slice_key, created_at FROM staged_posts),
p AS (SELECT *, floor((epoch({STAGING_TS_SQL}) - epoch(TIMESTAMP '2026-05-04 00:00:00')) / 900) AS k
      FROM d)
SELECT tweet_id, slice_key, created_at,
       strftime(TIMESTAMP '2026-05-04 00:00:00' + to_seconds(CAST(k * 900 AS BIGINT)), '%Y%m%d%H%M')
         AS assigned_slice_key,
       strftime(TIMESTAMP '2026-05-04 00:00:00' + to_seconds(CAST(k * 900 AS BIGINT)), '%Y%m%d%H%M')
         <> slice_key AS is_late
FROM p WHERE k >= 0 AND k < 768"""

LATE_POSTS_SQL = f"""
WITH p AS (
  SELECT tweet_id, slice_key, {STAGING_TS_SQL} AS created_ts,
         CASE WHEN strftime(try_strptime(slice_key, '%Y%m%d%H%M'), '%Y%m%d%H%M') = slice_key
              THEN try_strptime(slice_key, '%Y%m%d%H%M') END AS s
  FROM staged_posts),
o AS (SELECT * FROM p WHERE created_ts IS NOT NULL
      AND (s IS NULL OR created_ts < s OR created_ts >= s + INTERVAL 900 SECOND))
SELECT tweet_id, slice_key, min(created_ts) AS created_ts,
       CAST(floor((epoch_us(any_value(s)) - epoch_us(min(created_ts))) / 1000000) AS BIGINT)
         AS lag_seconds
FROM o GROUP BY tweet_id, slice_key"""
