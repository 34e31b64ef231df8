"""Consumers of the post stream, as checkpointed Structured Streaming queries.

The source is a folder (or file pattern) of landed stream records with the
columns ``sequence_number, shard_id, partition_key, arrival_time, data``. Each
consumer keeps its read position in its own checkpoint. Each micro-batch is written
under its own number, and a batch that is run again replaces its own rows, so a restart
neither loses nor repeats a record. No consumer needs a watermark: records count however
late they are read.
Tests and catch-up runs use ``availableNow``; a live consumer polls every few
seconds with ``processingTime``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from murmur.functions.time import time_bucket
from murmur.operators.scoring import HITS_SQL, LEXICON_SQL, SCORES_SQL, WEIGHTS_SQL, ConstantScorer, LexiconScorer
from murmur.schemas import SCORE_COLUMNS, STREAM_RECORDS
from murmur.sources.files import path_exists
from murmur.streaming.payload import (
    DECODE_PAYLOAD_SQL,
    VALID_PAYLOAD_SQL,
    decode_payload,
    parsed_payload,
    quarantine_reason,
)

SCORED = f"sequence_number STRING, pos INT, tweet_id STRING, {', '.join(f'{c} DOUBLE' for c in SCORE_COLUMNS)}, label STRING"
SCORE_OUTPUT = ["sequence_number", "pos", "tweet_id", *SCORE_COLUMNS, "label"]


def read_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The record stream with its declared schema."""
    reader = spark.readStream.schema(STREAM_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trigger(writer: DataStreamWriter, available_now: bool, interval: str = "10 seconds") -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_file_query(df: DataFrame, sink: str, checkpoint: str, name: str | None = None,
                     available_now: bool = True, interval: str = "10 seconds",
                     fmt: str = "parquet") -> StreamingQuery:
    """Start an append query into a file sink with its own checkpoint."""
    w = df.writeStream.format(fmt).option("path", sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return trigger(w.outputMode("append"), available_now, interval).start()


def write_batch(rows: DataFrame, sink: str, number: int, *within: str) -> None:
    """Keep the rows of a micro-batch under ``sink/batch=<number>``, in place of those an earlier try left there.

    The columns ``within`` make further folders below it.
    """
    (rows.withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", *within).parquet(sink))


def stored(spark: SparkSession, sink: str, schema: str | StructType) -> DataFrame:
    """The rows that a stream has written to ``sink`` so far: none before its first micro-batch."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    if path_exists(spark, sink):
        return spark.read.schema(schema).parquet(sink).select([f.name for f in fields])
    return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def start_batch_query(records: DataFrame, step: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                      available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Apply ``step`` to each micro-batch and keep its rows under ``sink/batch=<number>``."""
    def write(batch: DataFrame, number: int) -> None:
        write_batch(step(batch), sink, number)

    return trigger(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write),
                    available_now, interval).start()


def scored_stream(records: DataFrame, scorer) -> DataFrame:
    """Decoded posts of every record (redeliveries included) with their scores, without text."""
    posts = decode_payload(records)
    return scorer.score(posts).select(*SCORE_OUTPUT)


def stream_score(spark: SparkSession, source: str, lexicon: DataFrame, sink: str, checkpoint: str,
                 quarantine_sink: str | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Score the stream with the lexicon scorer into ``sink``; undecodable records go to
    ``quarantine_sink`` through a second query with its own checkpoint."""
    scorer = LexiconScorer(lexicon)
    queries = [start_batch_query(read_records(spark, source), lambda batch: scored_stream(batch, scorer), sink,
                                 f"{checkpoint}/scores", available_now)]
    if quarantine_sink:
        queries.append(start_file_query(quarantine_reason(read_records(spark, source)), quarantine_sink,
                                        f"{checkpoint}/quarantine", available_now=available_now))
    return queries


def stream_fanout(spark: SparkSession, source: str, lexicon: DataFrame, root: str,
                  available_now: bool = True) -> dict[str, StreamingQuery]:
    """Independent consumers of one stream: the lexicon and the constant scorer, each with its
    own sink (``root/<name>/out``) and checkpoint (``root/<name>/checkpoint``)."""
    out = {}
    for scorer in (LexiconScorer(lexicon), ConstantScorer()):
        def step(batch: DataFrame, scorer=scorer) -> DataFrame:
            return scored_stream(batch, scorer).withColumn("scorer", F.lit(scorer.name))

        out[scorer.name] = start_batch_query(read_records(spark, source), step, f"{root}/{scorer.name}/out",
                                             f"{root}/{scorer.name}/checkpoint", available_now)
    return out


def stream_record_quarantine(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    return start_file_query(quarantine_reason(read_records(spark, source)), sink, checkpoint,
                            available_now=available_now)


# --- redelivery filter ------------------------------------------------------------------------

ARRIVED = "sequence_number STRING, shard_id STRING, partition_key STRING, arrival_time TIMESTAMP, digest BINARY"


def stream_dedup_records(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the id, key, arrival and payload digest of every record; ``without_redeliveries`` reads them."""
    def step(batch: DataFrame) -> DataFrame:
        return batch.select("sequence_number", "shard_id", "partition_key", "arrival_time",
                            F.unhex(F.sha2("data", 256)).alias("digest"))

    return start_batch_query(read_records(spark, source), step, sink, checkpoint, available_now)


def arrived_records(spark: SparkSession, sink: str) -> DataFrame:
    return stored(spark, sink, ARRIVED)


def without_redeliveries(arrived: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Drop redeliveries: a record whose shard, partition key and data equal those of another
    record that arrived earlier (by arrival time, then sequence number), at most the horizon
    before it.

    Records are compared by arrival, in whatever order they were read. A payload is cut at
    multiples of the horizon, where only the last arrival of the stretch before matters, so one
    that is sent very often is spread over many tasks. To look at records since some time, pass
    those from one horizon earlier on.
    """
    key = ["shard_id", "partition_key", "digest"]
    rows = arrived.withColumn("_stretch", F.floor(F.unix_micros("arrival_time") / (horizon_seconds * 1_000_000)))
    last = rows.groupBy(*key, "_stretch").agg(F.max("arrival_time").alias("_last"))
    last = last.select(*[F.col(c).alias(f"_{c}") for c in key], (F.col("_stretch") + 1).alias("_next"), "_last")
    same = F.col("_stretch") == F.col("_next")
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    order = Window.partitionBy(*key, "_stretch").orderBy("arrival_time", "sequence_number")
    before = F.coalesce(F.lag("arrival_time").over(order), F.col("_last"))
    gap = F.unix_micros("arrival_time") - F.unix_micros("_before")
    return (rows.join(last, same, "left").withColumn("_before", before)
            .where(F.col("_before").isNull() | (gap > horizon_seconds * 1_000_000))
            .select("sequence_number", "shard_id", "partition_key", "arrival_time"))


# --- live arrival volume ----------------------------------------------------------------------

def arrival_volume(records: DataFrame, seconds: int = 900) -> DataFrame:
    """Records and decoded posts per epoch-aligned window of arrival time."""
    p = records.select(time_bucket("arrival_time", seconds).alias("window_time"), parsed_payload("data").alias("_p"))
    return p.groupBy("window_time").agg(F.count(F.lit(1)).alias("records"),
                                        F.coalesce(F.sum(F.size("_p")), F.lit(0)).cast("long").alias("posts"))


def stream_arrival_volume(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          seconds: int = 900, available_now: bool = True) -> StreamingQuery:
    """Keep what each micro-batch adds to its windows; ``total_volumes`` adds it up."""
    return start_batch_query(read_records(spark, source), lambda batch: arrival_volume(batch, seconds),
                             sink, checkpoint, available_now)


def total_volumes(spark: SparkSession, sink: str) -> DataFrame:
    """The current volume of each window: the sum over all micro-batches."""
    parts = stored(spark, sink, "window_time TIMESTAMP, records BIGINT, posts BIGINT")
    return parts.groupBy("window_time").agg(F.sum("records").alias("records"), F.sum("posts").alias("posts"))


# DuckDB reference SQL over views named like the input tables.
_SCORED_STREAM_SQL = ("WITH posts AS (" + DECODE_PAYLOAD_SQL + ")," + LEXICON_SQL + """,
h AS (SELECT sequence_number, pos, tweet_id, """ + HITS_SQL.format(t="text") + """ FROM posts, sets),
w AS (SELECT *, """ + WEIGHTS_SQL + """ FROM h),
lexicon AS (SELECT sequence_number, pos, tweet_id, """ + SCORES_SQL + """ FROM w)""")

STREAM_SCORE_SQL = _SCORED_STREAM_SQL + "\nSELECT * FROM lexicon"

STREAM_FANOUT_SQL = _SCORED_STREAM_SQL + """
SELECT 'lexicon' AS scorer, * FROM lexicon
UNION ALL
SELECT 'constant', sequence_number, pos, tweet_id, 0.25, 0.25, 0.25, 0.25, 'DEBUG' FROM posts"""

STREAM_DEDUP_RECORDS_SQL = """
WITH r AS (SELECT *, lag(arrival_time) OVER (PARTITION BY shard_id, partition_key, data
                                             ORDER BY arrival_time, sequence_number) AS prev
           FROM stream_records)
SELECT sequence_number, shard_id, partition_key, timezone('UTC', arrival_time) AS arrival_time FROM r
WHERE prev IS NULL OR arrival_time - prev > INTERVAL 3600 SECOND"""

STREAM_ARRIVAL_VOLUME_SQL = """
SELECT make_timestamp((CAST(floor(epoch(arrival_time)) AS BIGINT)
                       - ((CAST(floor(epoch(arrival_time)) AS BIGINT) % 900) + 900) % 900) * 1000000)
         AS window_time,
       count(*) AS records,
       CAST(coalesce(sum(CASE WHEN """ + VALID_PAYLOAD_SQL + """ THEN json_array_length(data) END), 0)
            AS BIGINT) AS posts
FROM stream_records GROUP BY 1"""
