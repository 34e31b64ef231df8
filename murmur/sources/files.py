"""Staging and score files, and the CSV exports the warehouse loads.

Every read passes a declared schema. Staging is JSON partitioned by topic and
slice, written with dynamic partition overwrite, so processing a slice again
replaces exactly that slice. A slice left without rows gets one row of nulls in their place,
which readers skip. Scores, and what slices add to the mart, are logs in which the latest run of
a slice counts. The detail CSV uses RFC 4180 quoting (a quote is
escaped by doubling it), keeps outer spaces, and writes NULL as ``\\N`` (a string
that reads like it gets one more backslash), so names with commas, quotes,
newlines and outer spaces, empty strings and NULLs all survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.time import parse_staging_time
from murmur.schemas import (
    DETAIL,
    DETAIL_COLUMNS,
    MART,
    MART_COLUMNS,
    MART_TIME_FORMAT,
    SCORE_COLUMNS,
    SCORE_FILE,
    STAGING_COLUMNS,
    STAGING_FILE,
)

NULL_MARK = "\\N"
DETAIL_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
}


SLICE = ["topic", "slice_key"]


def write_staging(staging: DataFrame, path: str, slices: DataFrame | None = None) -> None:
    """Write staging rows as JSON under ``topic=/slice_key=`` folders.

    The slices present in ``staging`` are replaced, and those of ``slices`` (columns topic and
    slice_key) too, even if they have no rows now; all others stay as they are.
    Null fields are written explicitly so every file carries all columns. Rows are
    gathered by slice first, so files follow slices; very large slices are split.
    """
    rows = staging.select(*STAGING_COLUMNS, *SLICE)
    if slices is not None:
        emptied = slices.select(*SLICE).distinct().join(rows.select(*SLICE), SLICE, "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    (rows.hint("rebalance", *(F.col(c) for c in SLICE))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").option("compression", "gzip").partitionBy(*SLICE).json(path))


def read_staging(spark: SparkSession, path: str, slices: DataFrame | None = None) -> DataFrame:
    """Read staging files (JSON lines or one-line arrays), all or those of some ``slices``; topic and
    slice come from the folders."""
    rows = spark.read.schema(STAGING_FILE).json(path)
    if slices is not None:  # the bounds keep the folders of all other times unread, the joined key those of other topics
        first, last = slices.agg(F.min("slice_key"), F.max("slice_key")).first()
        folder = F.concat_ws("/", *SLICE).alias("folder")
        rows = rows.where(F.col("slice_key").between(first, last)).select("*", folder).join(
            slices.select(*SLICE, folder).distinct(), [*SLICE, "folder"], "left_semi")
    return rows.where(F.coalesce("tweet_id", "text").isNotNull()).select(*STAGING_FILE.names)


def append_new(rows: DataFrame, path: str, key: list[str], within: str) -> None:
    """Append to a Parquet folder the rows whose ``key`` columns it does not hold yet.

    Rows with equal keys have equal values in the column ``within``. The range of its values in
    ``rows`` reaches the scan, so the rest of the history is not read.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        first, last = rows.agg(F.min(within), F.max(within)).first()
        held = spark.read.schema(rows.schema).parquet(path).where(F.col(within).between(first, last)).select(*key).distinct()
        rows = rows.join(held, key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def append_run(rows: DataFrame, path: str, run: int, slices: DataFrame, fmt: str) -> None:
    """Log what a run made of some ``slices``: its rows, and a row for each slice itself, so that one
    left without rows is known too. Nothing is rewritten; readers take the latest run of each slice."""
    marked = rows.unionByName(slices.select(*SLICE).distinct(), allowMissingColumns=True).withColumn("run", F.lit(run))
    packed = {"json": "gzip"}.get(fmt, "zstd")
    marked.write.mode("append").option("ignoreNullFields", "false").option("compression", packed).format(fmt).save(path)


def latest_runs(spark: SparkSession, path: str, schema: T.StructType, fmt: str, known: str, until: int | None = None) -> DataFrame:
    """The rows of each slice's latest run (up to the run ``until``) in a log of ``append_run``. The column
    ``known`` is null in the rows that only name a slice."""
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.LongType())])).format(fmt).load(path)
    log = log if until is None else log.where(F.col("run") <= until)
    latest = log.where(F.col(known).isNull()).groupBy(*SLICE).agg(F.max("run").alias("run"))  # every run names its slices
    return log.where(F.col(known).isNotNull()).join(latest, [*SLICE, "run"], "left_semi")


def write_scores(scores: DataFrame, path: str, run: int, slices: DataFrame, keep_text: bool = False) -> None:
    """Append the scores of some ``slices`` as JSON, in place of those of earlier runs; the text is dropped
    unless ``keep_text``, since staging holds it."""
    append_run(scores.select("tweet_id", *SCORE_COLUMNS, "label", *(["text"] if keep_text else []), *SLICE), path, run, slices, "json")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the current scores of all slices; a ``text`` field, where present, is ignored."""
    return latest_runs(spark, path, SCORE_FILE, "json", "tweet_id").drop("run")


def _replaced(field: T.StructField, pattern: str, replacement: str) -> Column:
    """The column of ``field``, with the pattern replaced in it if it holds strings."""
    text = isinstance(field.dataType, T.StringType)
    return F.regexp_replace(field.name, pattern, replacement).alias(field.name) if text else F.col(field.name)


def write_detail_csv(detail: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export detail rows as CSV with a header, in detail column order.

    ``mode`` is ``errorifexists`` (refuse an existing target) or ``overwrite`` (replace it).
    """
    marked = [_replaced(f, r"^(\\+N)\z", r"\\$1") for f in detail.select(*DETAIL_COLUMNS).schema]
    detail.select(*marked).write.mode(mode).options(**DETAIL_CSV_OPTIONS).csv(path)


def read_detail_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a detail export back with its declared schema, skipping the header."""
    rows = (spark.read.schema(DETAIL).options(**DETAIL_CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
    return rows.select(*(_replaced(f, r"^\\(\\+N)\z", "$1") for f in DETAIL))


def detail_table_rows(csv: DataFrame) -> DataFrame:
    """Detail CSV rows typed for the detail table: ``created_at`` parsed as a staging time."""
    return csv.withColumn("created_at", parse_staging_time("created_at")).select(*DETAIL_COLUMNS)


def write_mart_csv(mart: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export the mart as CSV with a header; times as ``yyyy-MM-dd HH:mm:ss``."""
    (mart.select(*MART_COLUMNS).write.mode(mode).option("header", "true")
     .option("timestampFormat", MART_TIME_FORMAT).option("nullValue", NULL_MARK).csv(path))


def read_mart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a mart export with its declared schema; a malformed row fails the read."""
    return (spark.read.schema(MART).option("header", "true").option("timestampFormat", MART_TIME_FORMAT)
            .option("nullValue", NULL_MARK).option("mode", "FAILFAST").csv(path))


__all__ = ["detail_table_rows", "read_detail_csv", "read_mart_csv", "read_scores", "read_staging",
           "write_detail_csv", "write_mart_csv", "write_scores", "write_staging"]


# DuckDB reference SQL over views named like the input tables: the detail rows as the
# typed table holds them after one load of the export.
DETAIL_TABLE_LOAD_SQL = """
SELECT s.tweet_id,
       CASE WHEN strftime(try_strptime(s.created_at, '%Y/%m/%d-%H:%M:%S'), '%Y/%m/%d-%H:%M:%S') = s.created_at
            THEN try_strptime(s.created_at, '%Y/%m/%d-%H:%M:%S') END AS created_at,
       s.location, s.name, s.referenced_tweets, s.text, s.user_id,
       s.username, s.verified, p.label, p.mixed, p.negative, p.neutral, p.positive
FROM staged_posts s JOIN post_scores p ON s.tweet_id = p.tweet_id"""
