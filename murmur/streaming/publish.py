"""Publishing staged posts to the post stream.

Each slice's distinct (tweet_id, text) entries, in (tweet_id, text) order, are
cut into records of at most 100. The position of an entry within its slice is
computed without sorting a slice in one task: entries are range-partitioned by
(slice_key, tweet_id, text) and written with their task-local row numbers, and a
small table of per-task offsets turns those into slice positions. Only the records themselves (at most 100 entries) are assembled per
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import written
from murmur.sources.files import append_new
from murmur.streaming.payload import encode_payload

RECORD_SIZE = 100


def slice_positions(entries: DataFrame, keys=("slice_key",), order=("tweet_id", "text"),
                    partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the 0-based rank of each row within its ``keys`` group by ``order``.

    Rows must be distinct on ``keys + order``. A hot group is spread over several range
    partitions instead of being sorted in one task.
    """
    cols = list(keys) + list(order)
    spark = entries.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(entries.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    per_task = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"),
                                                 F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    joined = ranged.join(offsets.select("_pid", *keys, "_off", "_first"), ["_pid", *keys])
    return joined.withColumn("pos", F.col("_off") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_off", "_first")


def publish_records(staging: DataFrame, size: int = RECORD_SIZE) -> DataFrame:
    """Stream records ``(key, chunk, value, n_posts)``: chunk c of a slice holds its entries
    ``size*c`` to ``size*c + size - 1``."""
    entries = staging.select("slice_key", "tweet_id", "text").distinct()
    ranked = slice_positions(entries).withColumn("chunk", F.floor(F.col("pos") / size).cast("int"))
    g = ranked.groupBy("slice_key", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tweet_id", "text"))).alias("_e"))
    entries_json = encode_payload(F.transform("_e", lambda e: F.struct(e["tweet_id"].alias("tweet_id"),
                                                                    e["text"].alias("text"))))
    return g.select(F.col("slice_key").alias("key"), "chunk", entries_json.alias("value"),
                    F.size("_e").alias("n_posts"))


def write_records(records: DataFrame, path: str, shard_id: str = "shard-0") -> None:
    """Append records to a stream folder in the layout consumers read (one Parquet file set per
    publish). A record's number names its slice, its chunk and a digest of its data: records that the
    stream holds already are left out, and a chunk that changed is published under a new number."""
    number = F.concat_ws("-", "key", F.lpad(F.col("chunk").cast("string"), 6, "0"), F.substring(F.sha2("value", 256), 1, 16))
    out = records.select(
        number.alias("sequence_number"), F.lit(shard_id).alias("shard_id"), F.col("key").alias("partition_key"),
        F.current_timestamp().alias("arrival_time"), F.col("value").alias("data"))
    append_new(out, path, ["sequence_number"], within="partition_key")


# DuckDB reference SQL over views named like the input tables.
STREAM_PUBLISH_SQL = """
WITH e AS (SELECT DISTINCT slice_key, tweet_id, text FROM staged_posts),
r AS (SELECT *, row_number() OVER (PARTITION BY slice_key ORDER BY tweet_id, text) - 1 AS pos FROM e)
SELECT slice_key AS key, CAST(pos // 100 AS INTEGER) AS chunk,
       to_json(list({'tweet_id': tweet_id, 'text': text} ORDER BY pos)) AS value,
       CAST(count(*) AS INTEGER) AS n_posts
FROM r GROUP BY slice_key, pos // 100"""
