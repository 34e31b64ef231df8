"""Second runs, plans of narrow scans, and texts that only look valid. All rows are made up for the tests."""

import pandas as pd
from pyspark.sql import functions as F

from murmur.functions.time import parse_iso_time, parse_staging_time
from murmur.operators import responses, selection
from murmur.operators.scoring import ConstantScorer, LexiconScorer, PandasModelScorer
from murmur.plans import pipeline
from murmur.schemas import STREAM_RECORDS
from murmur.session import setting
from murmur.sources import files, tables
from murmur.streaming import consume
from murmur.streaming.payload import decode_payload, quarantine_reason
from murmur.streaming.publish import slice_positions


def test_scoring_a_folder_twice_replaces_its_scores(spark, scratch_dir):
    rows = [(str(i), "2026/05/04-00:00:00", f"text {i}", None, "n", "u", "n", False, None, "heat, wave", f"20260504000{i % 2}") for i in range(6)]
    staged = spark.createDataFrame(rows, "tweet_id string, created_at string, text string, referenced_tweets string, name string, "
                                         "user_id string, username string, verified boolean, location string, topic string, slice_key string")
    files.write_staging(staged, f"{scratch_dir}/staging")
    for _ in range(2):
        pipeline.scoring_job(spark, f"{scratch_dir}/staging", ConstantScorer(), f"{scratch_dir}/scores")
        assert files.read_scores(spark, f"{scratch_dir}/scores").count() == 6


def test_payloads_must_be_json(spark):
    good = '[{"tweet_id": "1", "text": "a"}]'
    rows = [("good", good), ("quotes", good.replace('"', "'")), ("tail", good + " junk"), ("two", good + "," + good)]
    found = quarantine_reason(spark.createDataFrame(rows, "sequence_number string, data string")).collect()
    assert {r.sequence_number: r.reason for r in found} == {"quotes": "invalid", "tail": "invalid", "two": "invalid"}


def test_payloads_are_parsed_once_and_texts_digested_before_their_words(spark):
    records = spark.createDataFrame([], STREAM_RECORDS)
    for df in (decode_payload(records).where("tweet_id is not null"), quarantine_reason(records)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    lexicon = spark.createDataFrame([("good", "positive")], "term string, polarity string")
    plan = LexiconScorer(lexicon).hits(records.select("data"), "data")._jdf.queryExecution().analyzed().toString()
    above, below = plan.split("Generate posexplode", 1)
    assert "sha2(" in below and above.count("sha2(") == 1


def test_staging_times_have_one_layout_and_skip_no_hour(spark):
    times = ["2026/03/29-02:30:00", "2026/03/29-03:30:00", "+02026/03/29-03:30:00", "2026/3/29-03:30:00", "2026/02/29-03:30:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(parse_staging_time("t").isNotNull())
    assert [r[0] for r in df.collect()] == [True, True, False, False, False]
    with setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        again = spark.createDataFrame([(t,) for t in times], "t string").select(parse_staging_time("t").isNotNull())
        assert [r[0] for r in again.collect()] == [False, True, False, False, False]


def test_a_time_with_a_line_break_is_not_a_time(spark):
    df = spark.createDataFrame([("2026-05-04T00:00:00Z",), ("2026-05-04T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_time("t")).collect()] == [False, True]


def _scans(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line)


def test_narrow_scans_leave_texts_out_and_time_bounds_reach_the_scan(spark, sf0001):
    landed = tables.search_responses(spark, sf0001)
    for df in (responses.slice_cap(landed), responses.topic_window_volume(landed), responses.dedup_by_reference(landed)):
        spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
        assert "text:" not in _scans(df)
    staged = selection.time_range_filter(tables.staged_posts(spark, sf0001), "2026-05-05", "2026-05-06")
    assert "GreaterThanOrEqual(created_at,2026/05/05" in _scans(staged)


def _flow_state(spark, root):
    return [files.read_scores(spark, f"{root}/scores").count(), spark.read.parquet(f"{root}/quarantine").count(),
            spark.read.parquet(f"{root}/stream").count(), files.read_staging(spark, f"{root}/staging").count()]


def test_a_second_run_of_the_flow_changes_nothing_and_new_slices_are_added(spark, sf0001, scratch_dir):
    landed, lexicon = tables.search_responses(spark, sf0001), tables.lexicon_terms(spark, sf0001)
    middle = landed.agg(F.median(F.col("slice_key").cast("long"))).first()[0]
    early = landed.where(F.col("slice_key").cast("long") < middle)
    first = pipeline.end_to_end(spark, early, lexicon, scratch_dir).collect()
    state = _flow_state(spark, scratch_dir)
    assert sorted(pipeline.end_to_end(spark, early, lexicon, scratch_dir).collect()) == sorted(first)
    assert _flow_state(spark, scratch_dir) == state
    late = landed.where(F.col("slice_key").cast("long") >= middle)
    total = pipeline.end_to_end(spark, late, lexicon, scratch_dir).agg(F.sum("count_tweets")).first()[0]
    assert total > sum(r.count_tweets for r in first)
    scores, quarantined, published, staged = _flow_state(spark, scratch_dir)
    assert (scores > state[0], quarantined >= state[1], published > state[2], staged > state[3]) == (True,) * 4


def test_records_read_late_or_after_a_restart_count_as_in_one_batch(spark, sf0001, scratch_dir):
    records = tables.stream_records(spark, sf0001).select(*STREAM_RECORDS.names)
    records = records.unionByName(records.limit(5).withColumns({  # redelivered after ten minutes
        "sequence_number": F.concat(F.lit("again-"), "sequence_number"),
        "arrival_time": F.col("arrival_time") + F.expr("interval 10 minutes")}))
    source = f"{scratch_dir}/records"
    middle = records.agg(F.median(F.unix_seconds("arrival_time"))).first()[0]
    for part in (F.unix_seconds("arrival_time") > middle, F.unix_seconds("arrival_time") <= middle):
        records.where(part).write.mode("append").parquet(source)
        consume.stream_dedup_records(spark, source, f"{scratch_dir}/d", f"{scratch_dir}/dc").awaitTermination()
        consume.stream_arrival_volume(spark, source, f"{scratch_dir}/v", f"{scratch_dir}/vc").awaitTermination()
    once = records.withColumn("digest", F.unhex(F.sha2("data", 256)))
    for horizon in (60, 3600):
        assert (sorted(consume.without_redeliveries(consume.arrived_records(spark, f"{scratch_dir}/d"), horizon).collect())
                == sorted(consume.without_redeliveries(once, horizon).collect()))
    assert sorted(consume.total_volumes(spark, f"{scratch_dir}/v").collect()) == sorted(consume.arrival_volume(records).collect())


def test_positions_do_not_depend_on_exchange_reuse(spark):
    entries = spark.range(5000).select(F.lit("s").alias("slice_key"), F.col("id").cast("string").alias("tweet_id"), F.lit("t").alias("text"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = [r.pos for r in slice_positions(entries).orderBy("tweet_id").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found == list(range(5000))


def test_a_large_lexicon_scores_like_a_small_one(spark):
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    many = spark.range(60_000).select(F.concat(F.lit("zz"), letters).alias("term"), F.lit("negative").alias("polarity"))
    few = spark.createDataFrame([(" Good", "positive"), ("bad", "Negative"), ("odd", "positive"), ("odd", "negative")], many.schema)
    texts = spark.createDataFrame([("good good bad",), ("good good bad",), ("odd one",), ("",), (None,)], "text string")
    for lexicon in (few, few.union(many)):
        rows = LexiconScorer(lexicon).score(texts, keep_hits=True).collect()
        assert sorted(((r.text, r.pos_hits, r.neg_hits) for r in rows), key=str) == sorted(
            [("good good bad", 2, 1)] * 2 + [("odd one", 1, 1), ("", 0, 0), (None, None, None)], key=str)


def test_model_scores_have_two_places(spark):
    def load():
        return lambda texts: pd.DataFrame({"mixed": 0.123, "negative": 0.005, "neutral": 0.5, "positive": 1.0, "label": "NEUTRAL"}, index=texts.index)

    row = PandasModelScorer(load).score(spark.createDataFrame([("a",)], "text string")).first()
    assert (row.mixed, row.negative, row.neutral, row.positive, row.label) == (0.12, 0.01, 0.5, 1.0, "NEUTRAL")


def test_an_empty_ingest_still_reports_its_total(spark):
    empty = spark.createDataFrame([], "topic string, slice_key string")
    assert [tuple(r) for r in responses.ingest_counts(empty).collect()] == [(None, None, 0)]
