"""Fetching search responses slice by slice, in parallel.

The search schedule is cut into slices (15 minutes by default) and every slice of a topic is
one request. Requests are rows (topic, slice_key, cursor), so the slices of a schedule and the
rows that ``ingest_resume`` lists for a stopped run are fetched in the same way. They are dealt
to tasks, and a lost task repeats only its own requests. The request itself is the caller's
``fetch(topic, start_time, end_time, cursor) -> (status_code, body)``, where ``cursor`` is the
page asked for (None for the first) and ``body`` is the service's JSON document.

Request ids follow from the run and the request: a task that is tried again writes the same ids,
and another run writes new ones. The result is fetched anew by each action on it, so write it
once and go on from the files.

A status other than 200 fails the task and, after Spark's task retries, the run. With
``fail_on_error=False`` the attempt is kept instead, with its status and the body's ``error``,
for the ingest's quarantine.

``collect_responses`` adds responses to a folder one by one: each stays there from the moment its
own task ends, whatever becomes of the run. ``resume_fetch`` goes on from such a folder and asks
only for what it lacks.

``scan_responses`` decodes landed response documents (JSON lines with the same columns) with the
declared schema; ``decode_bodies`` does the same for fetched bodies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.time import parse_slice_key
from murmur.operators.responses import PAGE_KEYS, ingest_resume, missing_pages
from murmur.operators.selection import slice_schedule
from murmur.schemas import ISO_BOUND_FORMAT, SEARCH_RESPONSES, SLICE_SECONDS
from murmur.session import written

Fetch = Callable[[str, str, str, str | None], tuple[int, str]]

BODY_FIELDS = ("data", "includes", "meta", "error")
BODY = T.StructType([f for f in SEARCH_RESPONSES.fields if f.name in BODY_FIELDS])
FETCHED = T.StructType([f for f in SEARCH_RESPONSES.fields if f.name not in BODY_FIELDS]
                       + [T.StructField("body", T.StringType())])


def decode_bodies(fetched: DataFrame) -> DataFrame:
    """Parse each fetched body into the response columns, giving the landed-response schema."""
    parsed = fetched.withColumn("_body", F.from_json("body", BODY))
    return parsed.select(*[F.col(f"_body.{f.name}").alias(f.name) if f.name in BODY_FIELDS
                           else F.col(f.name) for f in SEARCH_RESPONSES.fields])


def fetch_requests(requests: DataFrame, fetch: Fetch, freq_seconds: int = SLICE_SECONDS,
                   tasks: int | None = None, fail_on_error: bool = True) -> DataFrame:
    """One decoded response for each row (topic, slice_key, cursor) of ``requests``.

    ``tasks`` bounds how many requests run at once; without it the cluster's task slots do.
    """
    run = uuid.uuid4()

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                status, body = fetch(r.topic, r.start_time, r.end_time, r.cursor)
                if status != 200 and fail_on_error:
                    raise RuntimeError(f"search request for {r.topic!r} slice {r.slice_key} returned status {status}")
                request_id = str(uuid.uuid5(run, f"{r.topic}\x00{r.slice_key}\x00{r.cursor or ''}"))
                yield pd.DataFrame([(request_id, *r, int(status), pd.Timestamp.now("UTC"), body)], columns=FETCHED.names)

    start = parse_slice_key("slice_key")
    end = start + F.make_dt_interval(secs=F.lit(freq_seconds))
    bounded = requests.select("topic", "slice_key", F.date_format(start, ISO_BOUND_FORMAT).alias("start_time"),
                              F.date_format(end, ISO_BOUND_FORMAT).alias("end_time"), "cursor")
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    return decode_bodies(bounded.repartition(tasks).mapInPandas(ask, FETCHED))


def sliced_fetch(spark: SparkSession, fetch: Fetch, topics: Sequence[str], start: str | datetime,
                 end: str | datetime, freq_seconds: int = SLICE_SECONDS,
                 tasks: int | None = None, fail_on_error: bool = True) -> DataFrame:
    """One decoded response per topic and slice of the schedule (the end slice included)."""
    every = F.explode(F.array(*(F.lit(topic) for topic in topics)).cast("array<string>"))
    requests = slice_schedule(spark, start, end, freq_seconds).select(
        every.alias("topic"), "slice_key", F.lit(None).cast("string").alias("cursor"))
    return fetch_requests(requests, fetch, freq_seconds, tasks, fail_on_error)


def collect_responses(requests: DataFrame, fetch: Fetch, path: str, freq_seconds: int = SLICE_SECONDS, per_task: int = 1) -> None:
    """Fetch the rows (topic, slice_key, cursor) of ``requests`` into the Parquet folder ``path``.

    A task handles about ``per_task`` requests, and its file moves to the folder when it ends, not
    when the run does. Attempts with a bad status are kept too; they are asked for again by the next run.
    """
    requests = written(requests)
    tasks = max(1, -(-requests.count() // per_task))
    responses = fetch_requests(requests, fetch, freq_seconds, tasks, fail_on_error=False)
    responses.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def collected_responses(spark: SparkSession, path: str) -> DataFrame:
    """All responses in a folder that ``collect_responses`` adds to, those of unfinished runs included."""
    return spark.read.schema(SEARCH_RESPONSES).parquet(path)


def pending_requests(responses: DataFrame, start: str | datetime, end: str | datetime, freq_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Requests of the schedule that failed or were never made, and further pages that good responses announce."""
    return ingest_resume(responses, start, end, freq_seconds).select(*PAGE_KEYS).union(missing_pages(responses).select(*PAGE_KEYS))


def resume_fetch(spark: SparkSession, fetch: Fetch, path: str, start: str | datetime, end: str | datetime,
                 freq_seconds: int = SLICE_SECONDS, per_task: int = 1) -> DataFrame:
    """Request what the folder ``path`` lacks, add it there, and return the attempts of this run.

    New pages may announce further ones, which the next call requests.
    """
    before = written(collected_responses(spark, path).select("request_id"))
    collect_responses(pending_requests(collected_responses(spark, path), start, end, freq_seconds), fetch, path, freq_seconds, per_task)
    return collected_responses(spark, path).join(before, "request_id", "left_anti").select(*SEARCH_RESPONSES.names)


def scan_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed response documents (JSON lines, one response each) with the declared schema."""
    return spark.read.schema(SEARCH_RESPONSES).json(path)
