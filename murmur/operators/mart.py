"""The detail join and the windowed sentiment roll-ups.

Every mart measure is additive: volume, the four score sums (in whole
hundredths) with their non-null counts, and the label counts. So the roll-ups
never build the detail join. The scores are first reduced to one row of these
parts per post (a partial aggregate before the shuffle), staged rows join that
many-to-one, and the window aggregate sums the parts. A post scored many times
then adds one row per staged row instead of one per score pair, and a hot post
or window never gathers its rows in one task; AQE splits a staged-side hot key.
The results equal rolling up the full detail join exactly, as all sums are of
integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import half_up_ratio, hundredths, mean_from_hundredths
from murmur.functions.time import parse_staging_time, time_bucket
from murmur.schemas import DEBUG_LABEL, DETAIL_COLUMNS, LABELS, MART_COLUMNS, SCORE_COLUMNS, WINDOW_SECONDS

AVG_ORDER = ("positive", "negative", "neutral", "mixed")
SHARE_ORDER = ("MIXED", "POSITIVE", "NEGATIVE", "NEUTRAL")


def detail_join(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Every pair of a staging row and a score row with equal ``tweet_id``, in detail order.

    Unmatched rows on either side are dropped and repeats multiply. Post columns come from
    staging; only label and the four scores are taken from the scores.
    """
    s = scores.select("tweet_id", "label", *SCORE_COLUMNS)
    return staging.join(s, "tweet_id", "inner").select(*DETAIL_COLUMNS)


def unique_scores(scores: DataFrame) -> DataFrame:
    """One score per ``tweet_id``: the smallest (label, mixed, negative, neutral, positive,
    request_id); ``n_rows`` counts every score row of the id.

    A struct minimum is an ordinary partial aggregate, so a post scored very many times
    never gathers its rows in one place.
    """
    best = F.min(F.struct("label", *SCORE_COLUMNS, "request_id")).alias("_best")
    g = scores.groupBy("tweet_id").agg(best, F.count(F.lit(1)).alias("n_rows"))
    return g.select("tweet_id", *[F.col(f"_best.{c}").alias(c) for c in SCORE_COLUMNS],
                    F.col("_best.label").alias("label"), "n_rows")


def detail_join_unique(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Staging rows (repeats kept) joined to one score each, in detail order."""
    return detail_join(staging, unique_scores(scores))


def timed(df: DataFrame, seconds: int = WINDOW_SECONDS, time_col: str = "created_at") -> DataFrame:
    """Add ``ts`` (staging time, UTC) and ``window_time``; drop rows whose time does not parse."""
    ts = parse_staging_time(time_col)
    return (df.withColumn("ts", ts).where(F.col("ts").isNotNull())
              .withColumn("window_time", time_bucket("ts", seconds)))


def _partials(labels: Sequence[str] = LABELS) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for s in SCORE_COLUMNS:
        aggs.append(F.sum(hundredths(s)).alias(f"_s_{s}"))
        aggs.append(F.count(s).alias(f"_n_{s}"))
    for lab in labels:
        aggs.append(F.count_if(F.col("label") == F.lit(lab)).alias(f"_k_{lab}"))
    return aggs


def _avg(score: str) -> Column:
    return mean_from_hundredths(f"_s_{score}", f"_n_{score}").alias(f"avg_{score}")


def _share(label: str, fill_zero: bool = False) -> Column:
    return half_up_ratio(f"_k_{label}", "_n", 0.0 if fill_zero else None).alias(
        f"perc_tweet_{label.lower()}")


def _measures(g: DataFrame, keys: Sequence[str], fill_zero: bool) -> DataFrame:
    return g.select(*keys, *[_avg(s) for s in AVG_ORDER], F.col("_n").alias("count_tweets"),
                    *[_share(lab, fill_zero) for lab in SHARE_ORDER])


def rollup(detail: DataFrame, keys: Sequence[str], fill_zero: bool = False) -> DataFrame:
    """Mart columns per group of the ``keys`` columns over (timed) detail rows."""
    return _measures(detail.groupBy(*keys).agg(*_partials()), keys, fill_zero)


PART_LABELS = LABELS + (DEBUG_LABEL,)
PART_COLUMNS = (["_n"] + [f"_{p}_{s}" for s in SCORE_COLUMNS for p in "sn"]
                + [f"_k_{lab}" for lab in PART_LABELS])


def score_parts(scores: DataFrame, keys: Sequence[str] = ("tweet_id",)) -> DataFrame:
    """One row per post (``keys``): its number of score rows, score sums in hundredths with
    their non-null counts, and its count of each label."""
    return scores.groupBy(*keys).agg(*_partials(PART_LABELS))


def scored_rows(staging: DataFrame, scores: DataFrame, keys: Sequence[str] = ("tweet_id",)) -> DataFrame:
    """Staged rows with a score, each carrying its post's score parts (many-to-one join)."""
    return staging.join(score_parts(scores, keys), list(keys), "inner")


def rollup_parts(rows: DataFrame, keys: Sequence[str], fill_zero: bool = False) -> DataFrame:
    """Mart columns per group of ``keys`` over ``scored_rows``: the parts summed."""
    g = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in PART_COLUMNS])
    return _measures(g, keys, fill_zero)


def _timed_parts(staging: DataFrame, scores: DataFrame, seconds: int) -> DataFrame:
    return scored_rows(timed(staging.select("tweet_id", "created_at"), seconds), scores)


def sentiment_mart(staging: DataFrame, scores: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window: volume, mean of each score and share of each label (NULL when absent).

    Windows are the staging time floored to ``seconds`` since the epoch; rows whose time
    does not parse stay out. Volume counts (staged row, score row) pairs of one post, as
    the detail join does; DEBUG and other labels count only in the volume.
    """
    return rollup_parts(_timed_parts(staging, scores, seconds), ["window_time"]).select(*MART_COLUMNS)


def window_avg_scores(staging: DataFrame, scores: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    m = rollup_parts(_timed_parts(staging, scores, seconds), ["window_time"])
    return m.select("window_time", *[f"avg_{s}" for s in AVG_ORDER], F.col("count_tweets").alias("n"))


def window_count(staging: DataFrame, scores: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    d = timed(staging.select("tweet_id", "created_at"), seconds).join(
        scores.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("_n")), "tweet_id", "inner")
    return d.groupBy("window_time").agg(F.sum("_n").alias("count_tweets"))


def window_label_pivot(staging: DataFrame, scores: DataFrame, seconds: int = WINDOW_SECONDS,
                       labels: Sequence[str] = ("MIXED", "NEGATIVE", "NEUTRAL", "POSITIVE", DEBUG_LABEL)
                       ) -> DataFrame:
    """One count column per label (``n_<label>``); a count of 0 is NULL.

    The label list is fixed, so the schema is stable and no job runs to discover labels.
    """
    per_post = scores.groupBy("tweet_id").agg(*[
        F.count_if(F.col("label") == F.lit(lab)).alias(f"_k_{lab}") for lab in labels])
    d = timed(staging.select("tweet_id", "created_at"), seconds).join(per_post, "tweet_id", "inner")
    return d.groupBy("window_time").agg(*[
        F.nullif(F.sum(f"_k_{lab}"), F.lit(0)).alias(f"n_{lab.lower()}") for lab in labels])


def window_label_share(staging: DataFrame, scores: DataFrame, fill_zero: bool = False,
                       seconds: int = WINDOW_SECONDS) -> DataFrame:
    m = rollup_parts(_timed_parts(staging, scores, seconds), ["window_time"], fill_zero)
    return m.select("window_time", *[f"perc_tweet_{lab.lower()}" for lab in SHARE_ORDER])


def keyword_mart(staging: DataFrame, scores: DataFrame, terms: Sequence[str] = ("delay",),
                 seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The mart over staged rows whose text contains every term (case-insensitive)."""
    from murmur.operators.selection import keyword_filter
    return sentiment_mart(keyword_filter(staging, terms), scores, seconds)


def daily_sentiment(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """The mart's measures per UTC calendar day."""
    d = scored_rows(timed(staging.select("tweet_id", "created_at")).withColumn("day", F.to_date("ts")),
                    scores)
    cols = ["day"] + list(MART_COLUMNS[1:])
    return rollup_parts(d, ["day"]).select(*cols)


# DuckDB reference SQL over views named like the input tables.
TIMED_DETAIL_SQL = """
detail AS (
  SELECT s.*, p.label, p.mixed, p.negative, p.neutral, p.positive
  FROM staged_posts s JOIN post_scores p ON s.tweet_id = p.tweet_id
),
parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S'), '%Y/%m/%d-%H:%M:%S')
                      = created_at
                 THEN try_strptime(created_at, '%Y/%m/%d-%H:%M:%S') END AS ts
  FROM detail
),
timed AS (
  SELECT *, make_timestamp((CAST(floor(epoch(ts)) AS BIGINT)
                           - ((CAST(floor(epoch(ts)) AS BIGINT) % {seconds}) + {seconds}) % {seconds})
                           * 1000000) AS window_time
  FROM parsed WHERE ts IS NOT NULL
)"""

MEASURES_SQL = """
  CAST((200 * sum(CAST(round(positive * 100) AS BIGINT)) + count(positive)) // (2 * count(positive))
       AS DOUBLE) / 10000 AS avg_positive,
  CAST((200 * sum(CAST(round(negative * 100) AS BIGINT)) + count(negative)) // (2 * count(negative))
       AS DOUBLE) / 10000 AS avg_negative,
  CAST((200 * sum(CAST(round(neutral * 100) AS BIGINT)) + count(neutral)) // (2 * count(neutral))
       AS DOUBLE) / 10000 AS avg_neutral,
  CAST((200 * sum(CAST(round(mixed * 100) AS BIGINT)) + count(mixed)) // (2 * count(mixed))
       AS DOUBLE) / 10000 AS avg_mixed,
  count(*) AS count_tweets,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'MIXED'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_mixed,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'POSITIVE'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_positive,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'NEGATIVE'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_negative,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'NEUTRAL'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_neutral"""

SENTIMENT_MART_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=900)
                      + "\nSELECT window_time," + MEASURES_SQL + "\nFROM timed GROUP BY window_time")

HOURLY_MART_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=3600)
                   + "\nSELECT window_time," + MEASURES_SQL + "\nFROM timed GROUP BY window_time")

DAILY_SENTIMENT_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=900)
                       + "\nSELECT CAST(ts AS DATE) AS day," + MEASURES_SQL
                       + "\nFROM timed GROUP BY CAST(ts AS DATE)")

KEYWORD_MART_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=900).replace(
    "FROM staged_posts s JOIN", "FROM (SELECT * FROM staged_posts WHERE contains(lower(text), 'delay')) s JOIN")
    + "\nSELECT window_time," + MEASURES_SQL + "\nFROM timed GROUP BY window_time")

WINDOW_AVG_SCORES_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=900) + """
SELECT window_time,
  CAST((200 * sum(CAST(round(positive * 100) AS BIGINT)) + count(positive)) // (2 * count(positive))
       AS DOUBLE) / 10000 AS avg_positive,
  CAST((200 * sum(CAST(round(negative * 100) AS BIGINT)) + count(negative)) // (2 * count(negative))
       AS DOUBLE) / 10000 AS avg_negative,
  CAST((200 * sum(CAST(round(neutral * 100) AS BIGINT)) + count(neutral)) // (2 * count(neutral))
       AS DOUBLE) / 10000 AS avg_neutral,
  CAST((200 * sum(CAST(round(mixed * 100) AS BIGINT)) + count(mixed)) // (2 * count(mixed))
       AS DOUBLE) / 10000 AS avg_mixed,
  count(*) AS n
FROM timed GROUP BY window_time""")

WINDOW_COUNT_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=900)
                    + "\nSELECT window_time, count(*) AS count_tweets FROM timed GROUP BY window_time")

WINDOW_LABEL_PIVOT_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=900) + """
SELECT window_time,
  nullif(count(*) FILTER (WHERE label = 'MIXED'), 0) AS n_mixed,
  nullif(count(*) FILTER (WHERE label = 'NEGATIVE'), 0) AS n_negative,
  nullif(count(*) FILTER (WHERE label = 'NEUTRAL'), 0) AS n_neutral,
  nullif(count(*) FILTER (WHERE label = 'POSITIVE'), 0) AS n_positive,
  nullif(count(*) FILTER (WHERE label = 'DEBUG'), 0) AS n_debug
FROM timed GROUP BY window_time""")

WINDOW_LABEL_SHARE_SQL = ("WITH" + TIMED_DETAIL_SQL.format(seconds=900) + """
SELECT window_time,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'MIXED'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_mixed,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'POSITIVE'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_positive,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'NEGATIVE'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_negative,
  CAST((20000 * nullif(count(*) FILTER (WHERE label = 'NEUTRAL'), 0) + count(*)) // (2 * count(*))
       AS DOUBLE) / 10000 AS perc_tweet_neutral
FROM timed GROUP BY window_time""")

DETAIL_EXPORT_SQL = """
SELECT s.tweet_id, s.created_at, s.location, s.name, s.referenced_tweets, s.text, s.user_id,
       s.username, s.verified, p.label, p.mixed, p.negative, p.neutral, p.positive
FROM staged_posts s JOIN post_scores p ON s.tweet_id = p.tweet_id"""

UNIQUE_SCORES_SQL = """
SELECT tweet_id, mixed, negative, neutral, positive, label, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id
             ORDER BY label, mixed, negative, neutral, positive, request_id) AS rn,
         count(*) OVER (PARTITION BY tweet_id) AS n_rows
  FROM post_scores) WHERE rn = 1"""

DETAIL_JOIN_UNIQUE_SQL = """
WITH u AS (""" + UNIQUE_SCORES_SQL + """)
SELECT s.tweet_id, s.created_at, s.location, s.name, s.referenced_tweets, s.text, s.user_id,
       s.username, s.verified, u.label, u.mixed, u.negative, u.neutral, u.positive
FROM staged_posts s JOIN u ON s.tweet_id = u.tweet_id"""
