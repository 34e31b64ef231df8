"""From raw documents to a training mix, in five steps that each keep the columns of `documents`.

Each step is written to the shared work folder and read back from there, so a later failure repeats
only its own step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.decontamination import with_overlaps
from murmur.llm.exact_dedup import first_copies
from murmur.llm.mixing import mixed_texts
from murmur.llm.near_duplicates import one_of_each_class
from murmur.llm.quality import judged, trusted_documents
from murmur.llm.work import put_back, set_aside
from murmur.session import written


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    needed = ("doc_id", "lang", "text")
    return judged(set_aside(docs, *needed), trusted_documents(labels)).where("kept").select(put_back(docs.columns, *needed))


def exact_copies_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return first_copies(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each_class(docs)


def benchmark_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = with_overlaps(set_aside(docs, "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("overlaps") == 0).select(put_back(docs.columns, "text"))


def sources_mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    return mixed_texts(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_copies_removed),
    ("near-duplicate join", near_copies_removed),
    ("benchmark decontamination", benchmark_removed),
    ("source mix", sources_mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the table `documents` of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, step in STAGES:
        docs = written(step(spark, docs, data_dir))
    return docs
