"""Data-quality checks and repairs: rescoring, unmatched rows, mart keys and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import sanitize_text
from murmur.functions.time import parse_staging_time
from murmur.operators.mart import SENTIMENT_MART_SQL
from murmur.operators.responses import KEPT_ATTEMPTS_SQL, PAGE_KEYS, kept_attempts, successful_attempts
from murmur.schemas import MART_TABLE, MART_TABLE_COLUMNS, SCORE_COLUMNS
from murmur.session import written
from murmur.streaming.payload import DECODE_PAYLOAD_SQL, decode_payload

# Tie-break order when one window has several differing mart rows: greatest first.
MART_PREFERENCE = ("count_tweets", "avg_positive", "avg_neutral", "avg_mixed", "avg_negative",
                   "perc_tweet_positive", "perc_tweet_neutral", "perc_tweet_negative",
                   "perc_tweet_mixed")


def score_conflicts(scores: DataFrame) -> DataFrame:
    """Posts with more than one score row: rows, distinct score versions, labels and polls."""
    version = F.struct(*SCORE_COLUMNS, "label")
    g = scores.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"),
        F.count_distinct("label").alias("n_labels"), F.count_distinct("request_id").alias("n_polls"))
    return g.where(F.col("n_rows") > 1)


def unscored_posts(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Staged posts without any score row: their staged rows and first slice."""
    per_post = staging.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.min("slice_key").alias("first_slice_key"))
    return per_post.join(scores.select("tweet_id"), "tweet_id", "left_anti")


def orphan_scores(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Score rows whose post is not staged: their row count and sorted distinct labels."""
    per_post = scores.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.array_sort(F.collect_set("label")).alias("labels"))
    return per_post.join(staging.select("tweet_id"), "tweet_id", "left_anti")


def flow_audit(staging: DataFrame, records: DataFrame, scores: DataFrame) -> DataFrame:
    """How many posts of each slice reached the mart, and at which step the others were lost.

    A post is in the mart when it is scored and has a readable time; otherwise it counts as
    ``untimed`` (scored), ``unscored`` (published in a readable record) or ``unpublished``.
    """
    def known(ids: DataFrame, name: str) -> DataFrame:
        return ids.select("tweet_id", F.lit(True).alias(name)).distinct()

    timed = F.max(parse_staging_time("created_at").isNotNull()).alias("timed")
    posts = (staging.groupBy("slice_key", "tweet_id").agg(timed).join(known(scores, "scored"), "tweet_id", "left")
             .join(known(decode_payload(records), "published"), "tweet_id", "left"))
    scored, published = F.coalesce("scored", F.lit(False)), F.coalesce("published", F.lit(False))
    return posts.groupBy("slice_key").agg(
        F.count(F.lit(1)).alias("staged"), F.count_if(scored & F.col("timed")).alias("in_mart"),
        F.count_if(scored & ~F.col("timed")).alias("untimed"), F.count_if(~scored & published).alias("unscored"),
        F.count_if(~scored & ~published).alias("unpublished"))


def removed_posts(responses: DataFrame, staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Posts that some good attempt listed but the latest good attempt of no page lists any more, with
    the time of the last attempt that did and the staged and score rows they still have."""
    good = successful_attempts(responses).select("request_id", "fetched_at", F.explode("data.id").alias("tweet_id")).where("tweet_id is not null")
    latest = kept_attempts(responses.select("request_id", *PAGE_KEYS, "fetched_at", "status_code")).select("request_id", F.lit(True).alias("_kept"))
    removed = (good.join(latest, "request_id", "left").groupBy("tweet_id")
               .agg(F.max("fetched_at").alias("last_seen_at"), F.count("_kept").alias("_kept")).where("_kept = 0").drop("_kept"))
    for rows, name in ((staging, "staged_rows"), (scores, "score_rows")):
        held = rows.select("tweet_id").join(removed, "tweet_id", "left_semi").groupBy("tweet_id").agg(F.count(F.lit(1)).alias(name))
        removed = removed.join(held, "tweet_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    return removed


LOST_TEXT = "nan"
_CHOICE = ("slice_key", "created_at", "text", "referenced_tweets", "name", "user_id", "username", "verified", "location")


def repaired_staging(staging: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per staged post, with clean text and, where the staged text was lost, the referenced post's
    text from any good attempt, the latest first.

    ``text_source`` tells whether the text is the row's ``own``, ``restored`` or ``missing`` (then null).
    Of a post's rows one with a text is preferred, then the smallest by ``_CHOICE``, nulls last.
    The result is read from files of its own, so the staging table may change afterwards.
    """
    lost = F.coalesce((F.col("text") == LOST_TEXT) & F.col("referenced_tweets").isNotNull(), F.lit(False))
    order = [c for name in _CHOICE for c in (F.col(name).isNull().alias(f"{name}_null"), F.col(name))]
    best = staging.groupBy("tweet_id").agg(F.min(F.struct(lost.alias("lost"), *order)).alias("best"), F.count(F.lit(1)).alias("n_rows"))
    best = written(best.select("tweet_id", "n_rows", "best.lost", *(f"best.{c}" for c in _CHOICE)).withColumn("text", sanitize_text("text")))
    textless = written(best.where("lost").drop("text"))
    wanted = textless.select(F.col("referenced_tweets").alias("id")).distinct()
    listed = successful_attempts(responses).select("fetched_at", "request_id", F.posexplode("includes.tweets").alias("pos", "t"))
    found = (listed.select("fetched_at", "request_id", "pos", "t.*").where("text is not null").join(wanted, "id", "left_semi").groupBy("id")
             .agg(F.max_by("text", F.struct("fetched_at", "request_id", -F.col("pos"))).alias("found")))
    source = F.when(F.col("found").isNotNull(), "restored").otherwise("missing")
    restored = written(textless.join(found, F.col("referenced_tweets") == F.col("id"), "left").select(
        *textless.columns, sanitize_text("found").alias("text"), source.alias("text_source")))
    # Most posts have a text. They are not joined, as one task would get all without a reference, nor written again.
    return best.where("not lost").withColumn("text_source", F.lit("own")).unionByName(restored).select(
        "tweet_id", "created_at", "text", "referenced_tweets", "name", "user_id", "username", "location", "verified", "slice_key",
        "text_source", "n_rows")


def mart_key_check(mart: DataFrame) -> DataFrame:
    """Window keys breaking the mart's not-null primary key: NULL keys (one row) and keys held
    by several rows, with their row and distinct-row counts."""
    full = F.struct(*[F.col(c) for c in mart.columns])
    g = mart.groupBy("window_time").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct(full).alias("distinct_rows"))
    return g.where(F.col("window_time").isNull() | (F.col("rows") > 1))


def mart_history_repair(history: DataFrame) -> DataFrame:
    """One row per non-null window: the greatest row by ``MART_PREFERENCE`` (nulls lowest).

    A struct maximum is a partial aggregate, so a window with many copies is reduced where
    the copies are, not gathered in one task.
    """
    best = F.max(F.struct(*MART_PREFERENCE)).alias("_best")
    g = history.where(F.col("window_time").isNotNull()).groupBy("window_time").agg(best)
    return g.select("window_time", *[F.col(f"_best.{c}").alias(c) for c in MART_PREFERENCE]).select(
        *MART_TABLE_COLUMNS)


def as_table_types(mart: DataFrame) -> DataFrame:
    """A mart in the warehouse table's column order and types (INT count, DECIMAL(5,4) measures)."""
    return mart.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_TABLE.fields])


def mart_upsert(fresh: DataFrame, history: DataFrame) -> DataFrame:
    """The mart table after merging a fresh mart: fresh windows replace history windows, other
    history windows keep one row each (repaired), NULL keys are dropped."""
    f = as_table_types(fresh)
    kept = mart_history_repair(history).join(f.select("window_time"), "window_time", "left_anti")
    return f.unionByName(kept)


def mart_reconcile(fresh: DataFrame, history: DataFrame) -> DataFrame:
    """Window-by-window comparison of the warehouse mart with a fresh one."""
    h = history.where(F.col("window_time").isNotNull()).groupBy("window_time").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.max("count_tweets").cast("long").alias("history_count"))
    f = fresh.select("window_time", F.col("count_tweets").cast("long").alias("fresh_count"))
    j = h.join(f, "window_time", "full_outer")
    status = (F.when(F.col("history_rows").isNotNull() & F.col("fresh_count").isNotNull(), "both")
               .when(F.col("history_rows").isNotNull(), "history_only").otherwise("fresh_only"))
    both = F.col("history_rows").isNotNull() & F.col("fresh_count").isNotNull()
    return j.select("window_time", status.alias("status"),
                    F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
                    "history_count", "fresh_count",
                    F.when(both, F.col("fresh_count") - F.col("history_count")).alias("count_diff"))


# DuckDB reference SQL over views named like the input tables.
SCORE_CONFLICTS_SQL = """
SELECT tweet_id, count(*) AS n_rows,
       count(DISTINCT (mixed, negative, neutral, positive, label)) AS n_versions,
       count(DISTINCT label) AS n_labels, count(DISTINCT request_id) AS n_polls
FROM post_scores GROUP BY tweet_id HAVING count(*) > 1"""

UNSCORED_POSTS_SQL = """
SELECT tweet_id, count(*) AS n_rows, min(slice_key) AS first_slice_key FROM staged_posts
WHERE tweet_id NOT IN (SELECT tweet_id FROM post_scores) GROUP BY tweet_id"""

ORPHAN_SCORES_SQL = """
SELECT tweet_id, count(*) AS n_rows, list_sort(list(DISTINCT label)) AS labels FROM post_scores
WHERE tweet_id NOT IN (SELECT tweet_id FROM staged_posts) GROUP BY tweet_id"""

MART_KEY_CHECK_SQL = """
SELECT timezone('UTC', window_time) AS window_time, count(*) AS rows,
       count(DISTINCT (window_time, count_tweets, avg_positive, avg_neutral, avg_mixed, avg_negative,
                       perc_tweet_positive, perc_tweet_neutral, perc_tweet_negative, perc_tweet_mixed))
         AS distinct_rows
FROM mart_history GROUP BY window_time HAVING window_time IS NULL OR count(*) > 1"""

MART_HISTORY_REPAIR_SQL = """
SELECT timezone('UTC', window_time) AS window_time, count_tweets, avg_positive, avg_neutral, avg_mixed,
       avg_negative, perc_tweet_positive, perc_tweet_neutral, perc_tweet_negative, perc_tweet_mixed
FROM (SELECT *, row_number() OVER (PARTITION BY window_time ORDER BY
        count_tweets DESC NULLS LAST, avg_positive DESC NULLS LAST, avg_neutral DESC NULLS LAST,
        avg_mixed DESC NULLS LAST, avg_negative DESC NULLS LAST, perc_tweet_positive DESC NULLS LAST,
        perc_tweet_neutral DESC NULLS LAST, perc_tweet_negative DESC NULLS LAST,
        perc_tweet_mixed DESC NULLS LAST) AS rn
      FROM mart_history WHERE window_time IS NOT NULL)
WHERE rn = 1"""

_FRESH = "WITH fresh AS (" + SENTIMENT_MART_SQL + ")"

MART_RECONCILE_SQL = _FRESH + """,
h AS (SELECT timezone('UTC', window_time) AS window_time, count(*) AS history_rows,
             CAST(max(count_tweets) AS BIGINT) AS history_count
      FROM mart_history WHERE window_time IS NOT NULL GROUP BY ALL)
SELECT coalesce(h.window_time, f.window_time) AS window_time,
       CASE WHEN h.window_time IS NOT NULL AND f.window_time IS NOT NULL THEN 'both'
            WHEN h.window_time IS NOT NULL THEN 'history_only' ELSE 'fresh_only' END AS status,
       coalesce(h.history_rows, 0) AS history_rows, h.history_count, f.count_tweets AS fresh_count,
       f.count_tweets - h.history_count AS count_diff
FROM h FULL OUTER JOIN fresh f ON h.window_time = f.window_time"""

_TYPED_COLUMNS_SQL = """SELECT window_time, CAST(count_tweets AS INTEGER) AS count_tweets,
       CAST(avg_positive AS DECIMAL(5,4)) AS avg_positive, CAST(avg_neutral AS DECIMAL(5,4)) AS avg_neutral,
       CAST(avg_mixed AS DECIMAL(5,4)) AS avg_mixed, CAST(avg_negative AS DECIMAL(5,4)) AS avg_negative,
       CAST(perc_tweet_positive AS DECIMAL(5,4)) AS perc_tweet_positive,
       CAST(perc_tweet_neutral AS DECIMAL(5,4)) AS perc_tweet_neutral,
       CAST(perc_tweet_negative AS DECIMAL(5,4)) AS perc_tweet_negative,
       CAST(perc_tweet_mixed AS DECIMAL(5,4)) AS perc_tweet_mixed
"""

# The fresh mart in the warehouse table's column order and types.
TABLE_TYPED_MART_SQL = _FRESH + "\n" + _TYPED_COLUMNS_SQL + "FROM fresh"

MART_TABLE_UPSERT_SQL = _FRESH + """,
repaired AS (""" + MART_HISTORY_REPAIR_SQL + """)
""" + _TYPED_COLUMNS_SQL + """FROM fresh
UNION ALL
SELECT * FROM repaired WHERE window_time NOT IN (SELECT window_time FROM fresh)"""

FLOW_AUDIT_SQL = """
WITH posts AS (SELECT slice_key, tweet_id, bool_or(coalesce(
    strftime(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S'), '%Y/%m/%d-%H:%M:%S') = created_at, false)) AS timed
  FROM staged_posts GROUP BY ALL),
flags AS (SELECT slice_key, timed, tweet_id IN (SELECT tweet_id FROM post_scores) AS scored,
                 coalesce(tweet_id IN (SELECT tweet_id FROM (""" + DECODE_PAYLOAD_SQL + """) WHERE tweet_id IS NOT NULL), false) AS published FROM posts)
SELECT slice_key, count(*) AS staged, count(*) FILTER (WHERE scored AND timed) AS in_mart,
       count(*) FILTER (WHERE scored AND NOT timed) AS untimed, count(*) FILTER (WHERE NOT scored AND published) AS unscored,
       count(*) FILTER (WHERE NOT scored AND NOT published) AS unpublished
FROM flags GROUP BY slice_key"""

REMOVED_POSTS_SQL = "WITH" + KEPT_ATTEMPTS_SQL + """,
listed AS (SELECT p.id AS tweet_id, max(fetched_at) AS seen FROM search_responses, unnest(data) AS u(p) WHERE status_code = 200 AND p.id IS NOT NULL GROUP BY 1)
SELECT tweet_id, timezone('UTC', seen) AS last_seen_at,
       (SELECT count(*) FROM staged_posts s WHERE s.tweet_id = l.tweet_id) AS staged_rows,
       (SELECT count(*) FROM post_scores s WHERE s.tweet_id = l.tweet_id) AS score_rows
FROM listed l WHERE tweet_id NOT IN (SELECT p.id FROM kept, unnest(data) AS u(p) WHERE p.id IS NOT NULL)"""

REPAIRED_STAGING_SQL = r"""
WITH best AS (
  SELECT *, coalesce(text = 'nan' AND referenced_tweets IS NOT NULL, false) AS lost, count(*) OVER (PARTITION BY tweet_id) AS n_rows FROM staged_posts
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY lost, slice_key NULLS LAST, created_at NULLS LAST, text NULLS LAST, referenced_tweets NULLS LAST,
    name NULLS LAST, user_id NULLS LAST, username NULLS LAST, verified NULLS LAST, location NULLS LAST) = 1),
found AS (
  SELECT t.id, t.text AS found FROM search_responses, unnest(includes.tweets) WITH ORDINALITY AS u(t, pos) WHERE status_code = 200 AND t.text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY fetched_at DESC, request_id DESC, pos) = 1)
SELECT tweet_id, created_at, regexp_replace(CASE WHEN lost THEN found ELSE text END, '[^ !#-~]', ' ', 'g') AS text, referenced_tweets, name, user_id, username,
       location, verified, slice_key, CASE WHEN NOT lost THEN 'own' WHEN found IS NOT NULL THEN 'restored' ELSE 'missing' END AS text_source, n_rows
FROM best LEFT JOIN found ON lost AND referenced_tweets = id"""
