"""Exact duplicates by content sort.

Texts count as equal when they are identical after each run of white space becomes one space.
Rows are range-partitioned by the start of the normalised text, its digest and the document id,
at splitters that Spark samples, and sorted within each partition, so equal texts are adjacent.
Each row is then compared in full with the one before it. As the id is part of the sort key, a
text with very many copies is spread over several partitions; its runs are joined by digest.

Null texts count as empty. Of equal texts the smallest id stays; rows with equal text and id are
told apart by their place in the sort, so exactly one row stays. Null ids sort last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.llm.work import text_batches
from murmur.session import written

_FOLDED = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_RUN = T.StructType([T.StructField("text_sha256", T.StringType()), T.StructField("starts", T.BooleanType()),
                     T.StructField("part", T.IntegerType())])


def normalised(text: F.Column) -> F.Column:
    """Text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _FOLDED, " ")


def _content_sorted(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns row (all of the input's) and content, with equal contents next to each other."""
    content = normalised(F.col(text_col))
    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"),
                        F.substring(content, 1, 16).alias("head"), F.unhex(F.sha2(content, 256)).alias("digest"))
            .repartitionByRange("head", "digest", F.col("id").asc_nulls_last())
            .sortWithinPartitions("head", "digest", F.col("id").asc_nulls_last())
            .select("row", normalised(F.col("row").getField(text_col)).cast("binary").alias("content")))


def _mark_runs(only_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, digest = None, ""
        for batch in batches:
            content = batch.column("content")
            if not len(content):
                continue
            same = pa.concat_arrays([pa.array([content[0].as_py() == last]), pc.equal(content[1:], content[:-1])])
            digests = []
            for i, repeated in enumerate(same.to_pylist()):
                if not repeated:
                    digest = hashlib.sha256(content[i].as_buffer()).hexdigest()
                digests.append(digest)
            last = content[-1].as_py()
            starts = pc.invert(same)
            out = pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(digests, pa.string()), starts, pa.array([part] * len(content), pa.int32())],
                names=["row", *_RUN.names])
            yield out.filter(starts) if only_first else out
    return mark


def _runs(docs: DataFrame, id_col: str, text_col: str, only_first: bool, keep: list[str]) -> DataFrame:
    rows = _content_sorted(text_batches(docs), id_col, text_col)
    rows = rows.select(F.struct(*(F.col("row").getField(c).alias(c) for c in keep)).alias("row"), "content")
    return rows.mapInArrow(_mark_runs(only_first), T.StructType([rows.schema["row"], *_RUN]))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256."""
    runs = written(_runs(docs.select(id_col, text_col), id_col, text_col, False, [id_col])
                   .select(F.col("row").getField(id_col).alias(id_col), *_RUN.names))
    groups = written(runs.groupBy("text_sha256").agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size"),
                                                     F.min("part").alias("first_part")))
    return runs.join(groups, "text_sha256").select(
        id_col, "keep_id", "group_size", (F.col("starts") & (F.col("part") == F.col("first_part"))).alias("kept"),
        "text_sha256")


def first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns: one of each text.

    A run that goes on in a later partition leaves a row in each, so at most one row per partition
    has to be taken out again; the list of those is as short as the list of partitions.
    """
    first = written(_runs(docs, id_col, text_col, True, docs.columns))
    split = (first.groupBy("text_sha256").agg(F.min("part").alias("first_part"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("text_sha256").alias("again"), "first_part"))
    stays = first.join(F.broadcast(split), (F.col("text_sha256") == F.col("again"))
                       & (F.col("part") > F.col("first_part")), "left_anti")
    return stays.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents are copies of another, and which copy stays."""
    return copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
