"""Catalog tables for the detail rows and the mart.

Parquet catalog tables accept no PRIMARY KEY, no MERGE and NULLs in a NOT NULL
column, so the mart's key is enforced here: keys are checked on the existing
and the incoming rows before a write, and a refresh writes the merged table to
a new folder and then points the table at it in one catalog operation. Readers
see the old version or the new one, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.quality import (TABLE_TYPED_MART_SQL, as_table_types, mart_history_repair,
                                     mart_key_check, mart_upsert)
from murmur.schemas import DETAIL_TABLE, MART_TABLE, MART_TABLE_COLUMNS


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def define_table(spark: SparkSession, name: str, schema, location: str) -> None:
    """Declare a Parquet table at ``location`` unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def define_mart_table(spark: SparkSession, name: str, root: str) -> None:
    """Declare the typed mart table (window_time, count_tweets INT, eight DECIMAL(5,4))."""
    define_table(spark, name, MART_TABLE, f"{root}/{name}/v-initial")


def define_detail_table(spark: SparkSession, name: str, root: str) -> None:
    define_table(spark, name, DETAIL_TABLE, f"{root}/{name}/v-initial")


def append_detail(spark: SparkSession, rows: DataFrame, name: str) -> None:
    """Append typed detail rows to the detail table, by column name."""
    rows.select(*[f.name for f in DETAIL_TABLE.fields]).write.mode("append").insertInto(name)


def load_mart(spark: SparkSession, export: DataFrame, name: str, root: str) -> None:
    """Append rows of a mart export to the mart table, declaring it if missing.

    The keys of the table and the export are checked together first: a null or repeated
    window raises ``ValueError`` and leaves the table as it is.
    """
    define_mart_table(spark, name, root)
    broken = mart_key_check(spark.table(name).unionByName(as_table_types(export))).limit(5).collect()
    if broken:
        raise ValueError(f"null or repeated windows in {name} and the export: {[str(r.window_time) for r in broken]}")
    append_mart(export, name)


def append_mart(rows: DataFrame, name: str) -> None:
    """Append mart rows as they are, to a declared table.

    Columns are matched to the table by name (the table orders them differently) and cast to
    its types: INT count, DECIMAL(5,4) measures.
    """
    as_table_types(rows).select(*MART_TABLE_COLUMNS).write.mode("append").insertInto(name)


# DuckDB reference SQL over views named like the input tables: the mart table after one
# load of the mart export into an empty table.
MART_TABLE_LOAD_SQL = TABLE_TYPED_MART_SQL


def replace_table(spark: SparkSession, name: str, rows: DataFrame, root: str) -> str:
    """Write ``rows`` to a new version folder and switch the table to it atomically.

    Returns the new location. Earlier versions are left in place for readers still
    holding them.
    """
    location = f"{root}/{name}/v-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {name}")
    return location


def upsert_mart(spark: SparkSession, fresh: DataFrame, name: str, root: str) -> DataFrame:
    """Merge a fresh mart into the mart table so every window has exactly one row.

    Declares the table if missing, checks existing and incoming keys, replaces
    overlapping windows instead of appending them, and returns the key violations found
    (one row per bad key, with ``source`` ``existing`` or ``incoming``), read back from
    where they were written beside the table. Running it twice with the same fresh mart
    leaves the same table.
    """
    define_mart_table(spark, name, root)
    existing = spark.table(name)
    report = (mart_key_check(existing).withColumn("source", F.lit("existing"))
              .unionByName(mart_key_check(as_table_types(fresh)).withColumn("source", F.lit("incoming"))))
    report_path = f"{root}/{name}/key-report-{uuid.uuid4().hex[:12]}"
    report.write.mode("errorifexists").parquet(report_path)
    replace_table(spark, name, mart_upsert(fresh, existing), root)
    return spark.read.parquet(report_path)


def replace_windows(spark: SparkSession, name: str, fresh: DataFrame, windows: DataFrame, root: str) -> None:
    """Put the rows of ``fresh`` in place of all rows of some ``windows`` of the mart table, atomically."""
    kept = spark.table(name).join(windows.select("window_time"), "window_time", "left_anti").select(*MART_TABLE_COLUMNS)
    replace_table(spark, name, kept.unionByName(as_table_types(fresh)), root)


def repair_mart(spark: SparkSession, name: str, root: str) -> str:
    """Rewrite the mart table with one row per non-null window, atomically."""
    return replace_table(spark, name, mart_history_repair(spark.table(name)), root)
