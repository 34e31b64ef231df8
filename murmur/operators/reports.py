"""Dashboard reports over the detail rows and the mart.

Period reports weight by post (they aggregate detail rows, not window means).
Like the mart, they never build the detail join: staged rows join one row of
additive score parts per post (see ``murmur.operators.mart``) and the reports
sum those parts.
Time-series reports avoid a global sort: the rolling view is a partial
aggregate exploded to the windows it feeds, and "previous window" is a lag
within each UTC day plus a per-day carry, so no task ever holds more than a
day of windows or one row per day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import (HASHTAG_PATTERN, MENTION_PATTERN, half_up_ratio, hundredths, marked_words,
                              mean_from_hundredths, normalize_place)
from murmur.operators.mart import (AVG_ORDER, SENTIMENT_MART_SQL, SHARE_ORDER, TIMED_DETAIL_SQL,
                                   PART_COLUMNS, scored_rows, timed)
from murmur.operators.selection import to_utc
from murmur.schemas import LABELS, SCORE_COLUMNS, WINDOW_SECONDS


def _in_period(c: Column, start: str | datetime | None, end: str | datetime | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(to_utc(start)))
    if end is not None:
        cond = cond & (c < F.lit(to_utc(end)))
    return cond


def _timed_parts(staging: DataFrame, scores: DataFrame,
                 staging_cols=("tweet_id", "created_at")) -> DataFrame:
    return scored_rows(timed(staging.select(*staging_cols)), scores)


def _sums(*names: str) -> list[Column]:
    return [F.sum(c).alias(c) for c in names]


def _score_sums(*scores: str) -> list[Column]:
    return _sums("_n", *[f"_{p}_{s}" for s in scores for p in "sn"])


def range_label_share(staging: DataFrame, scores: DataFrame, start=None, end=None) -> DataFrame:
    """Share of each label among the detail rows timed in ``[start, end)``; one row.

    A label that never occurs has share 0.0; with no rows all shares are NULL.
    """
    d = _timed_parts(staging, scores).where(_in_period(F.col("ts"), start, end))
    g = d.agg(*_sums("_n", *[f"_k_{lab}" for lab in LABELS]))
    g = g.select(F.coalesce("_n", F.lit(0)).cast("long").alias("_n"),
                 *[F.coalesce(f"_k_{lab}", F.lit(0)).alias(f"_k_{lab}") for lab in LABELS])
    return g.select(F.col("_n").alias("total"), *[
        half_up_ratio(f"_k_{lab}", "_n", 0.0).alias(f"share_{lab.lower()}") for lab in SHARE_ORDER])


def range_avg_scores(staging: DataFrame, scores: DataFrame, start=None, end=None) -> DataFrame:
    """Mean of each score over the detail rows timed in ``[start, end)``, weighted by post."""
    d = _timed_parts(staging, scores).where(_in_period(F.col("ts"), start, end))
    return d.agg(*_score_sums(*SCORE_COLUMNS)).select(
        *[mean_from_hundredths(f"_s_{s}", f"_n_{s}").alias(f"avg_{s}") for s in AVG_ORDER],
        F.coalesce("_n", F.lit(0)).cast("long").alias("n"))


def range_total(mart: DataFrame, start=None, end=None) -> DataFrame:
    """Total posts of the mart windows in ``[start, end)``; 0 when none."""
    m = mart.where(_in_period(F.col("window_time"), start, end))
    return m.agg(F.coalesce(F.sum("count_tweets"), F.lit(0)).cast("long").alias("total"))


def volume_timeline(mart: DataFrame, start=None, end=None) -> DataFrame:
    """Post count per mart window in ``[start, end)``, in time order."""
    m = mart.where(_in_period(F.col("window_time"), start, end))
    return m.select("window_time", "count_tweets").orderBy("window_time")


def score_timeline(mart: DataFrame, start=None, end=None) -> DataFrame:
    """Four rows per mart window (one per score category), in time then category order."""
    m = mart.where(_in_period(F.col("window_time"), start, end))
    cats = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"avg_{c}").alias("avg_score"))
                     for c in AVG_ORDER])
    return m.select("window_time", F.inline(cats)).orderBy("window_time", "category")


def sentiment_shift(mart: DataFrame) -> DataFrame:
    """Change of each mart window against the previous window that has posts."""
    cols = ["window_time", "count_tweets", "avg_positive", "avg_negative"]
    m = mart.select(*cols).withColumn("_day", F.to_date("window_time"))
    row = F.struct(*cols)
    in_day = Window.partitionBy("_day").orderBy("window_time")
    m = m.withColumn("_prev", F.lag(row).over(in_day))
    # The last window of each day, carried to the next day that has windows. This table has
    # one row per day, so ordering it in one task is cheap at any data volume.
    last = m.groupBy("_day").agg(F.max(row).alias("_last"))
    last = last.withColumn("_carry", F.lag("_last").over(Window.orderBy("_day"))).select("_day", "_carry")
    j = m.join(last, "_day", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return j.select(
        "window_time", prev["window_time"].alias("prev_window_time"),
        (F.col("count_tweets") - prev["count_tweets"]).alias("delta_count"),
        (F.col("avg_positive") - prev["avg_positive"]).alias("delta_avg_positive"),
        (F.col("avg_negative") - prev["avg_negative"]).alias("delta_avg_negative"),
    ).orderBy("window_time")


def rolling_sentiment(staging: DataFrame, scores: DataFrame, span: int = 4,
                      seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window with rows: volume and mean positive/negative over it and the ``span - 1``
    windows before it (empty windows count as empty).

    Each window's partial sums are sent to the ``span`` windows they belong to and summed
    there: one exchange of per-window partials and no ordering at all.
    """
    per = _timed_parts(staging, scores).groupBy("window_time").agg(
        F.sum("_n").alias("n"), F.sum("_s_positive").alias("sp"), F.sum("_n_positive").alias("np"),
        F.sum("_s_negative").alias("sn"), F.sum("_n_negative").alias("nn"))
    offsets = F.array(*[F.lit(i * seconds) for i in range(span)])
    fed = per.select("*", F.explode(offsets).alias("_off")).withColumn(
        "_target", F.timestamp_seconds(F.unix_seconds("window_time") + F.col("_off")))
    g = fed.groupBy("_target").agg(
        F.sum(F.when(F.col("_off") == 0, F.col("n"))).alias("_own"),
        F.sum("n").alias("n"), F.sum("sp").alias("sp"), F.sum("np").alias("np"),
        F.sum("sn").alias("sn"), F.sum("nn").alias("nn"))
    return g.where(F.col("_own") > 0).select(
        F.col("_target").alias("window_time"), "n",
        mean_from_hundredths("sp", "np").alias("avg_positive"),
        mean_from_hundredths("sn", "nn").alias("avg_negative"))


def empty_windows(staging: DataFrame, scores: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Windows between the first and last window with detail rows that have none.

    The candidate windows are generated in two steps (days, then the windows of each day),
    so no single row or task expands the whole span.
    """
    windows = _timed_parts(staging, scores).select("window_time").distinct()
    bounds = windows.agg(F.unix_seconds(F.min("window_time")).alias("lo"),
                         F.unix_seconds(F.max("window_time")).alias("hi"))
    per_block = max(1, 86400 // seconds)
    n = (F.col("hi") - F.col("lo")) / seconds + 1
    blocks = bounds.where(F.col("lo").isNotNull()).select(
        "lo", n.cast("long").alias("n"),
        F.explode(F.sequence(F.lit(0).cast("long"), (n / per_block).cast("long"))).alias("block"))
    cand = blocks.repartition("block").select(
        "lo", "n", "block",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(per_block - 1).cast("long"))).alias("j"))
    cand = cand.withColumn("idx", F.col("block") * per_block + F.col("j"))
    cand = cand.where(F.col("idx") < F.col("n")).select(
        F.timestamp_seconds(F.col("lo") + F.col("idx") * seconds).alias("window_time"))
    return cand.join(windows, "window_time", "left_anti")


def verified_sentiment(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Volume and mean positive/negative per (UTC day, verified flag); NULL flag = unknown."""
    d = _timed_parts(staging, scores, ("tweet_id", "created_at", "verified")).withColumn(
        "day", F.to_date("ts"))
    g = d.groupBy("day", "verified").agg(*_score_sums("positive", "negative"))
    return g.select("day", "verified", F.col("_n").alias("n"),
                    mean_from_hundredths("_s_positive", "_n_positive").alias("avg_positive"),
                    mean_from_hundredths("_s_negative", "_n_negative").alias("avg_negative"))


def location_sentiment(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Volume, mean positive and share of NEGATIVE per normalised author location."""
    s = staging.select("tweet_id", normalize_place("location").alias("place")).where(
        F.col("place").isNotNull() & (F.col("place") != ""))
    g = scored_rows(s, scores).groupBy("place").agg(*_score_sums("positive"), *_sums("_k_NEGATIVE"))
    return g.select("place", F.col("_n").alias("n"),
                    mean_from_hundredths("_s_positive", "_n_positive").alias("avg_positive"),
                    half_up_ratio("_k_NEGATIVE", "_n", 0.0).alias("perc_negative"))


def _ranked_top(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the greatest ``value`` (ties: smallest ``key``), ranked from 1.

    ``orderBy().limit()`` runs as a per-partition top-k merged at the end, and the rank is
    numbered over those ``k`` rows only.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(value).desc(), F.col(key).asc())))


def top_authors(staging: DataFrame, scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most distinct staged posts, with their mean positive score.

    Only the winners' rows take part in the score join; the k winners are a broadcast of
    a known size.
    """
    authored = staging.where(F.col("user_id").isNotNull())
    counts = authored.groupBy("user_id").agg(F.count_distinct("tweet_id").alias("posts"),
                                             F.min("username").alias("username"))
    top = _ranked_top(counts, "user_id", "posts", k)
    rows = authored.select("user_id", "tweet_id").join(F.broadcast(top.select("user_id")), "user_id")
    pos = rows.join(scores.select("tweet_id", "positive"), "tweet_id").groupBy("user_id").agg(
        F.sum(hundredths("positive")).alias("sp"), F.count("positive").alias("np"))
    return top.join(F.broadcast(pos), "user_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "user_id", "username", "posts",
        mean_from_hundredths("sp", "np").alias("avg_positive")).orderBy("rank")


def top_referenced_posts(staging: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` referenced posts with the most distinct referencing posts."""
    refs = staging.where(F.col("referenced_tweets").isNotNull())
    counts = refs.groupBy("referenced_tweets").agg(F.count_distinct("tweet_id").alias("posts"))
    top = _ranked_top(counts, "referenced_tweets", "posts", k)
    return top.select(F.col("rank").cast("int").alias("rank"), "referenced_tweets", "posts").orderBy("rank")


def hashtag_sentiment(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Per UTC day and hashtag: volume, mean of each score and share of each label.

    Hashtags are lower-cased and count once per staged row. Only the tag arrays travel
    through the score join (not the texts), and the explode comes after it, so a row
    with many tags is joined once; a hashtag that dominates a day is summed in partial
    aggregates before the shuffle.
    """
    tagged = staging.select("tweet_id", "created_at", marked_words("text", HASHTAG_PATTERN).alias("_tags"))
    rows = scored_rows(timed(tagged.where(F.size("_tags") > 0)), scores)
    d = rows.select(F.to_date("ts").alias("day"), F.explode("_tags").alias("hashtag"), *PART_COLUMNS)
    g = d.groupBy("day", "hashtag").agg(*_sums(*PART_COLUMNS))
    return g.select("day", "hashtag", F.col("_n").alias("count_tweets"),
                    *[mean_from_hundredths(f"_s_{s}", f"_n_{s}").alias(f"avg_{s}") for s in AVG_ORDER],
                    *[half_up_ratio(f"_k_{lab}", "_n", 0.0).alias(f"perc_tweet_{lab.lower()}")
                      for lab in SHARE_ORDER])


def top_mentions(staging: DataFrame, scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts mentioned in the most distinct staged posts, with the mean positive
    score of the posts that mention them (over their detail rows).

    Mentions are lower-cased. Counting distinct posts per account is a two-level partial
    aggregate; only the winners' rows take part in the score join.
    """
    mentions = staging.select("tweet_id", F.explode(marked_words("text", MENTION_PATTERN)).alias("account"))
    counts = mentions.groupBy("account").agg(F.count_distinct("tweet_id").alias("posts"))
    top = _ranked_top(counts, "account", "posts", k)
    rows = mentions.join(F.broadcast(top.select("account")), "account")
    pos = scored_rows(rows, scores).groupBy("account").agg(*_sums("_s_positive", "_n_positive"))
    return top.join(F.broadcast(pos), "account", "left").select(
        F.col("rank").cast("int").alias("rank"), "account", "posts",
        mean_from_hundredths("_s_positive", "_n_positive").alias("avg_positive")).orderBy("rank")


def author_reach(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Per window: detail rows, exact distinct non-null authors and detail rows per author.

    This is the exact counterpart of the HyperLogLog reach estimate. Distinct authors are
    counted in two grouping levels (window and author first, then window), each with a
    partial aggregate before its exchange, so neither a crowded window nor a prolific
    author is gathered in one task. ``posts_per_author`` covers the rows with an author,
    half-up to 4 places, NULL when a window has no author.
    """
    rows = scored_rows(timed(staging.select("tweet_id", "created_at", "user_id")), scores)
    per_author = rows.groupBy("window_time", "user_id").agg(F.sum("_n").alias("_rows"))
    g = per_author.groupBy("window_time").agg(
        F.sum("_rows").alias("count_tweets"),
        F.count("user_id").alias("authors"),
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("_rows")).otherwise(F.lit(0))).alias("_authored"))
    return g.select("window_time", "count_tweets", "authors",
                    half_up_ratio("_authored", "authors").alias("posts_per_author"))


# DuckDB reference SQL over views named like the input tables.

_TD = "WITH" + TIMED_DETAIL_SQL.format(seconds=900)
_MART = "WITH mart AS (" + SENTIMENT_MART_SQL + ")"


def _mean_sql(c: str) -> str:
    return (f"CAST((200 * sum(CAST(round({c} * 100) AS BIGINT)) + count({c})) // (2 * count({c}))"
            f" AS DOUBLE) / 10000")


def _share_sql(cond: str, zero: str = "NULL") -> str:
    return (f"CASE WHEN count(*) = 0 THEN NULL WHEN count(*) FILTER (WHERE {cond}) = 0 THEN {zero} "
            f"ELSE CAST((20000 * count(*) FILTER (WHERE {cond}) + count(*)) // (2 * count(*)) AS DOUBLE)"
            f" / 10000 END")


RANGE_LABEL_SHARE_SQL = _TD + f"""
SELECT count(*) AS total,
  {_share_sql("label = 'MIXED'", "0.0")} AS share_mixed,
  {_share_sql("label = 'POSITIVE'", "0.0")} AS share_positive,
  {_share_sql("label = 'NEGATIVE'", "0.0")} AS share_negative,
  {_share_sql("label = 'NEUTRAL'", "0.0")} AS share_neutral
FROM timed"""

RANGE_AVG_SCORES_SQL = _TD + f"""
SELECT {_mean_sql("positive")} AS avg_positive, {_mean_sql("negative")} AS avg_negative,
       {_mean_sql("neutral")} AS avg_neutral, {_mean_sql("mixed")} AS avg_mixed, count(*) AS n
FROM timed"""

RANGE_TOTAL_SQL = _MART + "\nSELECT CAST(coalesce(sum(count_tweets), 0) AS BIGINT) AS total FROM mart"

VOLUME_TIMELINE_SQL = _MART + "\nSELECT window_time, count_tweets FROM mart ORDER BY window_time"

SCORE_TIMELINE_SQL = _MART + """
SELECT window_time, category, avg_score FROM (
  SELECT window_time, 'positive' AS category, avg_positive AS avg_score FROM mart
  UNION ALL SELECT window_time, 'negative', avg_negative FROM mart
  UNION ALL SELECT window_time, 'neutral', avg_neutral FROM mart
  UNION ALL SELECT window_time, 'mixed', avg_mixed FROM mart)
ORDER BY window_time, category"""

SENTIMENT_SHIFT_SQL = _MART + """
SELECT window_time, lag(window_time) OVER w AS prev_window_time,
       count_tweets - lag(count_tweets) OVER w AS delta_count,
       avg_positive - lag(avg_positive) OVER w AS delta_avg_positive,
       avg_negative - lag(avg_negative) OVER w AS delta_avg_negative
FROM mart WINDOW w AS (ORDER BY window_time) ORDER BY window_time"""

ROLLING_SENTIMENT_SQL = _TD + """,
own AS (SELECT DISTINCT window_time FROM timed)
SELECT o.window_time, count(*) AS n, """ + _mean_sql("t.positive") + """ AS avg_positive,
       """ + _mean_sql("t.negative") + """ AS avg_negative
FROM own o JOIN timed t
  ON t.window_time > o.window_time - INTERVAL 3600 SECOND AND t.window_time <= o.window_time
GROUP BY o.window_time"""

EMPTY_WINDOWS_SQL = _TD + """,
own AS (SELECT DISTINCT window_time FROM timed),
span AS (SELECT unnest(generate_series(min(window_time), max(window_time), INTERVAL 900 SECOND))
                AS window_time FROM own)
SELECT window_time FROM span WHERE window_time NOT IN (SELECT window_time FROM own)"""

VERIFIED_SENTIMENT_SQL = _TD + f"""
SELECT CAST(ts AS DATE) AS day, verified, count(*) AS n, {_mean_sql("positive")} AS avg_positive,
       {_mean_sql("negative")} AS avg_negative
FROM timed GROUP BY ALL"""

LOCATION_SENTIMENT_SQL = r"""
WITH s AS (SELECT tweet_id, lower(regexp_replace(regexp_replace(location, '\s+', ' ', 'g'), '^ | $', '', 'g'))
                  AS place FROM staged_posts),
d AS (SELECT s.place, p.label, p.positive FROM s JOIN post_scores p ON s.tweet_id = p.tweet_id
      WHERE s.place IS NOT NULL AND s.place <> '')
SELECT place, count(*) AS n, """ + _mean_sql("positive") + """ AS avg_positive,
       """ + _share_sql("label = 'NEGATIVE'", "0.0") + """ AS perc_negative
FROM d GROUP BY place"""

TOP_AUTHORS_SQL = """
WITH c AS (SELECT user_id, count(DISTINCT tweet_id) AS posts, min(username) AS username
           FROM staged_posts WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY posts DESC, user_id ASC) AS INTEGER) AS rank FROM c),
t AS (SELECT * FROM r WHERE rank <= 20),
a AS (SELECT s.user_id, """ + _mean_sql("p.positive") + """ AS avg_positive
      FROM staged_posts s JOIN post_scores p ON s.tweet_id = p.tweet_id
      WHERE s.user_id IN (SELECT user_id FROM t) GROUP BY s.user_id)
SELECT t.rank, t.user_id, t.username, t.posts, a.avg_positive
FROM t LEFT JOIN a ON t.user_id = a.user_id ORDER BY t.rank"""

TOP_REFERENCED_POSTS_SQL = """
WITH c AS (SELECT referenced_tweets, count(DISTINCT tweet_id) AS posts
           FROM staged_posts WHERE referenced_tweets IS NOT NULL GROUP BY referenced_tweets),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY posts DESC, referenced_tweets ASC) AS INTEGER) AS rank
      FROM c)
SELECT rank, referenced_tweets, posts FROM r WHERE rank <= 20 ORDER BY rank"""

_TAGS_SQL = "list_distinct(list_transform(regexp_extract_all(text, '{p}', 1), lambda t: lower(t)))"

HASHTAG_SENTIMENT_SQL = _TD + """,
tagged AS (SELECT CAST(ts AS DATE) AS day, unnest(""" + _TAGS_SQL.format(p=HASHTAG_PATTERN) + """) AS hashtag,
                  label, mixed, negative, neutral, positive FROM timed)
SELECT day, hashtag, count(*) AS count_tweets, """ + ", ".join(
    f"{_mean_sql(s)} AS avg_{s}" for s in ("positive", "negative", "neutral", "mixed")) + ", " + ", ".join(
    f"{_share_sql(f'label = {lab!r}', '0.0')} AS perc_tweet_{lab.lower()}"
    for lab in ("MIXED", "POSITIVE", "NEGATIVE", "NEUTRAL")) + """
FROM tagged GROUP BY ALL"""

TOP_MENTIONS_SQL = """
WITH m AS (SELECT DISTINCT tweet_id, unnest(""" + _TAGS_SQL.format(p=MENTION_PATTERN) + """) AS account
           FROM staged_posts),
c AS (SELECT account, count(DISTINCT tweet_id) AS posts FROM m GROUP BY account),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY posts DESC, account ASC) AS INTEGER) AS rank FROM c),
t AS (SELECT * FROM r WHERE rank <= 20),
a AS (SELECT s.account, """ + _mean_sql("p.positive") + """ AS avg_positive
      FROM (SELECT tweet_id, unnest(""" + _TAGS_SQL.format(p=MENTION_PATTERN) + """) AS account
            FROM staged_posts) s
      JOIN post_scores p ON s.tweet_id = p.tweet_id
      WHERE s.account IN (SELECT account FROM t) GROUP BY s.account)
SELECT t.rank, t.account, t.posts, a.avg_positive
FROM t LEFT JOIN a ON t.account = a.account ORDER BY t.rank"""

AUTHOR_REACH_SQL = _TD + """
SELECT window_time, count(*) AS count_tweets, count(DISTINCT user_id) AS authors,
  CASE WHEN count(DISTINCT user_id) > 0
       THEN CAST((20000 * count(user_id) + count(DISTINCT user_id)) // (2 * count(DISTINCT user_id))
                 AS DOUBLE) / 10000 END AS posts_per_author
FROM timed GROUP BY window_time"""

