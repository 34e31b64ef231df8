"""A sentiment mart kept current by the post stream.

A post counts once, with the text of its first arrival, however often it is delivered. Each micro-batch
logs the first arrival of each of its posts, with its scores, by the day of the post. Then it works out
anew the days of the mart that it touched, from the first arrival of every post logged for them. So a
record may be late or repeated, a batch that runs again after a stop changes nothing, and neither the
order of the records nor the cut into batches alters the result. The mart is stored as exact sums, from
which its means and shares and the alerts are read.

Nothing but the log remembers what was read: there is no state to hold in memory or to expire, and a
micro-batch reads no other days than its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.time import parse_staging_time, time_bucket
from murmur.operators import mart as M
from murmur.operators.mood import unusual_windows
from murmur.operators.scoring import HITS_SQL, LEXICON_SQL, SCORES_SQL, WEIGHTS_SQL, LexiconScorer
from murmur.schemas import MART_COLUMNS, SCORE_COLUMNS, WINDOW_SECONDS
from murmur.streaming.consume import read_records, start_file_query, stored, trigger, write_batch
from murmur.streaming.payload import DECODE_PAYLOAD_SQL, decode_payload, quarantine_reason

ARRIVAL = ("arrival", "sequence_number", "pos")
_ARRIVED = "tweet_id STRING, arrival BIGINT, sequence_number STRING, pos INT"
TEXTS = f"{_ARRIVED}, text STRING, batch BIGINT"
POSTS = f"{_ARRIVED}, window_time TIMESTAMP, {', '.join(f'{c} DOUBLE' for c in SCORE_COLUMNS)}, label STRING, batch BIGINT, day DATE"
PARTS = f"window_time TIMESTAMP, {', '.join(f'{c} BIGINT' for c in M.PART_COLUMNS)}"


def first_arrivals(posts: DataFrame) -> DataFrame:
    """The row of each post that arrived first."""
    others = [c for c in posts.columns if c not in ("tweet_id", *ARRIVAL)]
    return posts.groupBy("tweet_id").agg(F.min(F.struct(*ARRIVAL, *others)).alias("first")).select("tweet_id", "first.*")


def _scored(texts: DataFrame, staging: DataFrame, scorer, seconds: int) -> DataFrame:
    """The first arrival of each post among ``texts``, with its scores and the window of its earliest staging time.

    Texts are scored and dropped before anything is sorted by post.
    """
    times = (staging.select("tweet_id", "created_at").join(texts.select("tweet_id"), "tweet_id", "left_semi")
             .groupBy("tweet_id").agg(F.min(parse_staging_time("created_at")).alias("ts")).where("ts is not null"))
    return (first_arrivals(scorer.score(texts).drop("text")).join(times, "tweet_id").withColumn("window_time", time_bucket("ts", seconds))
            .drop("ts").withColumn("day", F.to_date("window_time")))


ALERTS = "window_time TIMESTAMP, count_tweets BIGINT, perc_tweet_negative DOUBLE, expected_negative DOUBLE"


def _write_alerts(spark: SparkSession, root: str, number: int) -> None:
    """Log what this micro-batch changes about the alerts: windows newly flagged, flagged with other figures, or no longer."""
    windows = stored(spark, f"{root}/mart", PARTS).select("window_time", F.col("_n").alias("n"), F.col("_k_NEGATIVE").alias("k"))
    flagged, before = unusual_windows(windows), read_alerts(spark, root, number - 1)
    raised = flagged.exceptAll(before).withColumn("raised", F.lit(True))
    withdrawn = before.join(flagged, "window_time", "left_anti").withColumn("raised", F.lit(False))
    write_batch(raised.unionByName(withdrawn), f"{root}/alerts", number)


def read_alerts(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The alerts that stand after the micro-batch ``until`` (the last one, unless given)."""
    log = stored(spark, f"{root}/alerts", f"{ALERTS}, raised BOOLEAN, batch BIGINT")
    log = log if until is None else log.where(F.col("batch") <= until)
    columns = [c for c in log.columns if c not in ("window_time", "batch")]
    latest = log.groupBy("window_time").agg(F.max_by(F.struct(*columns), "batch").alias("last"))
    return latest.where("last.raised").select("window_time", *(f"last.{c}" for c in columns[:-1]))


def live_mart(spark: SparkSession, source: str, staging: DataFrame, lexicon: DataFrame, root: str, checkpoint: str,
              available_now: bool = True, seconds: int = WINDOW_SECONDS, max_files_per_trigger: int | None = None,
              alerts: bool = False) -> list[StreamingQuery]:
    """Keep the mart under ``root`` current with the record stream; read it with ``read_live_mart``.

    With ``alerts`` every micro-batch also updates the log of unusual windows. Each is raised once, and
    withdrawn when late records undo it; ``read_alerts`` gives those that stand.

    Records that do not decode are set aside under ``root/quarantine`` by a second query. Posts that
    ``staging`` does not know when their record is read are left out.
    """
    scorer = LexiconScorer(lexicon)

    def update(batch: DataFrame, number: int) -> None:
        this = F.col("batch") == number
        read = decode_payload(batch, F.unix_micros("arrival_time").alias("arrival")).where("tweet_id is not null and text is not null")
        write_batch(read, f"{root}/texts", number)
        texts = stored(spark, f"{root}/texts", TEXTS).where(this).drop("batch")
        write_batch(_scored(texts, staging, scorer, seconds), f"{root}/posts", number, "day")
        posts = stored(spark, f"{root}/posts", POSTS)
        days = F.broadcast(posts.where(this).select("day").distinct())  # so that the files of other days stay unread
        mart = M.score_parts(first_arrivals(posts.join(days, "day", "left_semi").drop("batch")), ["day", "window_time"])
        mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/mart")
        if alerts:
            _write_alerts(spark, root, number)

    records = read_records(spark, source, max_files_per_trigger)
    writer = records.writeStream.option("checkpointLocation", f"{checkpoint}/mart").foreachBatch(update)
    return [trigger(writer, available_now).start(),
            start_file_query(quarantine_reason(read_records(spark, source)), f"{root}/quarantine", f"{checkpoint}/quarantine",
                             available_now=available_now)]


def read_live_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart as of the last finished micro-batch."""
    return M.rollup_parts(stored(spark, f"{root}/mart", PARTS), ["window_time"]).select(*MART_COLUMNS)


# DuckDB reference SQL over views named like the input tables.
LIVE_POSTS_SQL = ("WITH decoded AS (" + DECODE_PAYLOAD_SQL + ")," + LEXICON_SQL + """,
firsts AS (SELECT tweet_id, text FROM decoded JOIN stream_records USING (sequence_number)
           WHERE tweet_id IS NOT NULL AND text IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY arrival_time, sequence_number, pos) = 1),
times AS (SELECT tweet_id, min(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S')) AS ts FROM staged_posts
          WHERE strftime(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S'), '%Y/%m/%d-%H:%M:%S') = created_at GROUP BY tweet_id),
h AS (SELECT ts, """ + HITS_SQL.format(t="text") + """ FROM firsts JOIN times USING (tweet_id), sets),
w AS (SELECT *, """ + WEIGHTS_SQL + """ FROM h),
timed AS (SELECT make_timestamp(CAST(floor(epoch(ts) / 900) AS BIGINT) * 900000000) AS window_time, """ + SCORES_SQL + """ FROM w)""")

LIVE_MART_SQL = LIVE_POSTS_SQL + "\nSELECT window_time," + M.MEASURES_SQL + "\nFROM timed GROUP BY window_time"

MOOD_ALERTS_SQL = LIVE_POSTS_SQL + """,
counts AS (SELECT window_time AS w, count(*) AS n, count(*) FILTER (WHERE label = 'NEGATIVE') AS k FROM timed GROUP BY 1),
history AS (SELECT a.w, a.n, a.k, CAST(sum(b.n) AS BIGINT) AS h, CAST(sum(b.k) AS BIGINT) AS bad FROM counts a JOIN counts b
            ON b.w < a.w AND b.w >= a.w - INTERVAL 24 HOUR GROUP BY ALL)
SELECT w AS window_time, n AS count_tweets, CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 10000 AS perc_tweet_negative,
       CAST((20000 * bad + h) // (2 * h) AS DOUBLE) / 10000 AS expected_negative
FROM history WHERE w >= (SELECT min(w) FROM counts) + INTERVAL 24 HOUR AND k * h > n * bad
  AND CAST(k * h - n * bad AS HUGEINT) * (k * h - n * bad) > CAST(9 * n AS HUGEINT) * bad * (h - bad)"""
