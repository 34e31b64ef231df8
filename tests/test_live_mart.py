"""The live mart under late, repeated and contradicting records, and streams with nothing to score. All records are made up."""

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from murmur.plans import jobs
from murmur.schemas import LEXICON_TERMS, STAGED_POSTS, STREAM_RECORDS
from murmur.sources.files import path_exists
from murmur.streaming import live

NOON = dt.datetime(2026, 5, 4, 12)
STAGED = [("1", "2026/05/04-10:00:00"), ("1", "2026/05/04-09:59:00"), ("2", "2026/05/04-10:01:00"), ("3", "2026/05/05-10:00:00"), ("4", "no time")]


def _record(number, minute, *posts):
    data = posts[0] if isinstance(posts[0], str) else json.dumps([{"tweet_id": i, "text": t} for i, t in posts])
    return number, "s", "k", NOON + dt.timedelta(minutes=minute), data


RECORDS = [_record("a", 5, ("1", "good"), ("2", "bad"), ("2", "good")), _record("b", 1, ("1", "bad"), ("4", "good")),
           _record("c", 9, ("1", "good"), ("2", "bad"), ("3", "fine"), ("5", "unknown")), _record("d", 0, "[cut"), _record("e", 2, (None, "x"), ("3", None))]


@pytest.fixture(scope="module")
def tables(spark):
    staged = spark.createDataFrame(STAGED, "tweet_id string, created_at string")
    lexicon = spark.createDataFrame([("good", "positive"), ("bad", "negative")], LEXICON_TERMS)
    return staged.select(*[F.col(c) if c in staged.columns else F.lit(None).alias(c) for c in STAGED_POSTS.names]), lexicon


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 3, 0, 1)])
def test_any_order_of_batches_with_restarts_gives_the_same_mart(spark, tables, scratch_dir, order):
    seen = []
    for records in ([RECORDS[i]] for i in order):  # a new query for each record, so each is a restart
        spark.createDataFrame(records, STREAM_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/records")
        for query in live.live_mart(spark, f"{scratch_dir}/records", *tables, f"{scratch_dir}/out", f"{scratch_dir}/state"):
            query.awaitTermination()
        seen.append(sorted(map(tuple, live.read_live_mart(spark, f"{scratch_dir}/out").collect())))
    # post 1 reads "bad" in the end, as its first arrival did, and lies in the window of its earliest staging time
    assert [(r[0], r[5], r[7], r[8]) for r in seen[-1]] == [
        (dt.datetime(2026, 5, 4, 9, 45), 1, None, 1.0), (dt.datetime(2026, 5, 4, 10), 1, None, 1.0), (dt.datetime(2026, 5, 5, 10), 1, None, None)]
    assert len(list(itertools.groupby(seen))) > 1
    assert [r.sequence_number for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").orderBy("sequence_number").collect()] == ["d", "e"]


def test_posts_are_kept_by_day_and_in_no_state(spark, tables, scratch_dir):
    for records in (RECORDS[:2], [_record("g", 20, ("3", "good"))]):
        spark.createDataFrame(records, STREAM_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/records")
        for query in live.live_mart(spark, f"{scratch_dir}/records", *tables, f"{scratch_dir}/out", f"{scratch_dir}/state"):
            query.awaitTermination()
    assert not path_exists(spark, f"{scratch_dir}/state/mart/state")
    posts = spark.read.parquet(f"{scratch_dir}/out/posts").select("batch", F.col("day").cast("string"), "tweet_id").collect()
    assert sorted(map(tuple, posts)) == [(0, "2026-05-04", "1"), (0, "2026-05-04", "2"), (1, "2026-05-05", "3")]


@pytest.mark.parametrize("records", [[], [_record("d", 0, "[cut"), _record("f", 1, "[]")]], ids=["no records", "only bad ones"])
def test_streams_without_posts_give_empty_results(spark, tables, scratch_dir, records):
    spark.createDataFrame(records, STREAM_RECORDS).coalesce(1).write.parquet(f"{scratch_dir}/stream_records.parquet")
    for table, name in zip(tables, ("staged_posts", "lexicon_terms")):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_score, jobs.stream_fanout, jobs.live_mart):
        assert job(spark, scratch_dir).count() == 0
    assert jobs.stream_record_quarantine(spark, scratch_dir).count() == len(records)
    assert jobs.stream_dedup_records(spark, scratch_dir).count() == len(records)
    assert jobs.stream_arrival_volume(spark, scratch_dir).count() == min(len(records), 1)


def test_alerts_follow_the_stored_mart_and_late_records_undo_them(spark, scratch_dir):
    """Made-up posts: a calm day, a bad window on the next one, then late good posts for that window."""
    times = {**{f"c{i}": "2026/05/04-10:00:00" for i in range(40)}, **{f"d{i}": "2026/05/05-10:00:00" for i in range(40)}}
    staging = spark.createDataFrame(list(times.items()), "tweet_id string, created_at string")
    lexicon = spark.createDataFrame([("bad", "negative")], LEXICON_TERMS)
    calm, worse, late = (tuple((f"{day}{i}", text(i)) for i in numbers) for day, numbers, text in (
        ("c", range(40), lambda i: "bad" if i < 4 else "fine"), ("d", range(10), lambda i: "bad" if i < 5 else "fine"), ("d", range(10, 40), lambda i: "fine")))
    seen = []
    for records in ([_record("a", 1, *calm)], [_record("b", 2, *worse)], [_record("b2", 3, *worse)], [_record("c", 4, *late)]):
        spark.createDataFrame(records, STREAM_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/records")
        for query in live.live_mart(spark, f"{scratch_dir}/records", staging, lexicon, f"{scratch_dir}/out", f"{scratch_dir}/state", alerts=True):
            query.awaitTermination()
        seen.append([tuple(r) for r in live.read_alerts(spark, f"{scratch_dir}/out").collect()])
    alert = (dt.datetime(2026, 5, 5, 10), 10, 0.5, 0.1)
    assert seen == [[], [alert], [alert], []]
    log = spark.read.parquet(f"{scratch_dir}/out/alerts").orderBy("batch").select("batch", "raised").collect()
    assert [tuple(r) for r in log] == [(1, True), (3, False)]  # raised once, withdrawn once
