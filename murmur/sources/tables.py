"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where the Parquet table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A file pattern matching exactly the table ``name``, for the streaming file source,
    which takes a folder or a pattern but not a single file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def staged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_posts")


def post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_scores")


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")


def mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mart_history")


def lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_terms")
