"""Refetched slices replace what they had produced: worked cases with made-up posts."""

import pytest
from pyspark.sql import functions as F

from murmur.operators.scoring import LexiconScorer
from murmur.plans import pipeline
from murmur.schemas import STAGING_FILE
from murmur.session import setting, written
from murmur.sources import files
from tests.made_up import attempt, responses

FIRST = [attempt("a", 0, [("1", "good day"), ("2", "bad day")]), attempt("b", 1, [("3", "good")]), attempt("c", 2, [("4", "fine")]),
         attempt("d", 3, [], status=503), attempt("e", 4, [("6", "calm")])]
LATER = [attempt("a2", 0, [("1", "good day"), ("2", "bad day"), ("9", "good")], fetched=5),  # one more post
         attempt("b2", 1, [], fetched=5),  # emptied
         attempt("c2", 2, [("4", "fine")], fetched=5),  # the same
         attempt("d2", 3, [("5", "bad")], fetched=5)]  # failed at first


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("good", "positive"), ("bad", "negative")], "term string, polarity string")


def test_a_refresh_replaces_slices_and_reports_their_windows(spark, lexicon, scratch_dir):
    root, table = f"{scratch_dir}/flow", "mart_refreshed"
    pipeline.end_to_end(spark, responses(spark, *FIRST), lexicon, root)
    everything, later = responses(spark, *FIRST, *LATER), responses(spark, *LATER)
    changed = pipeline.refresh(spark, everything, later, LexiconScorer(lexicon), root, table).orderBy("window_time").collect()
    assert [(r.window_time.minute, r.change, r.count_before, r.count_tweets) for r in changed] == [
        (0, "changed", 2, 3), (15, "gone", 1, None), (45, "new", None, 1)]
    assert changed[0].perc_tweet_positive == 0.6667 and changed[2].perc_tweet_negative == 1.0
    state = sorted(spark.table(table).collect())
    assert [(r.window_time.hour * 60 + r.window_time.minute, r.count_tweets) for r in state] == [(0, 3), (30, 1), (45, 1), (60, 1)]
    staged = files.read_staging(spark, f"{root}/staging")
    assert all(name.endswith(".json.gz") for name in staged.inputFiles())
    assert sorted(r.tweet_id for r in staged.collect()) == ["1", "2", "4", "5", "6", "9"]
    assert sorted(r.tweet_id for r in files.read_scores(spark, f"{root}/scores").collect()) == ["1", "2", "4", "5", "6", "9"]
    records = spark.read.parquet(f"{root}/stream")
    assert records.count() == records.select("sequence_number").distinct().count() == 4 + 2  # slices 0 and 3 anew, 2 not again

    assert pipeline.refresh(spark, everything, later, LexiconScorer(lexicon), root, table).count() == 0
    assert sorted(spark.table(table).collect()) == state and spark.read.parquet(f"{root}/stream").count() == 6
    whole = pipeline.end_to_end(spark, everything, lexicon, f"{scratch_dir}/anew").collect()
    assert sorted(whole) == sorted(pipeline.read_mart(spark, f"{root}/parts").collect())


def test_an_empty_refetch_through_the_whole_flow(spark, lexicon, scratch_dir):
    pipeline.end_to_end(spark, responses(spark, *FIRST[:2]), lexicon, scratch_dir)
    mart = pipeline.end_to_end(spark, responses(spark, FIRST[1], LATER[1]), lexicon, scratch_dir)
    assert [(r.window_time.minute, r.count_tweets) for r in mart.collect()] == [(0, 2)]


def test_only_the_folders_of_the_chosen_slices_are_read(spark, scratch_dir):
    keys = [("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("a/b", "1"), (None, "1"), ("", "2"), ("c", None)]
    rows = [{"tweet_id": str(i), "topic": topic, "slice_key": key} for i, (topic, key) in enumerate(keys)]
    files.write_staging(spark.createDataFrame(rows, STAGING_FILE), scratch_dir)
    chosen = written(spark.createDataFrame([("a", "1"), ("b", "2"), ("b", "2"), ("a/b", "1"), (None, "1"), ("c", None)], "topic string, slice_key string"))
    with setting(spark, "spark.sql.maxMetadataStringLength", "4000"):
        found = files.read_staging(spark, scratch_dir, chosen)
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.tweet_id for r in found.collect()) == ["0", "3", "4"]
    scan = next(line for line in plan.splitlines() if "FileScan json" in line)
    assert "dynamicpruningexpression(concat_ws(/, topic" in scan


def test_a_log_is_searched_for_the_latest_runs_by_the_rows_that_name_slices(spark, scratch_dir):
    slices = spark.createDataFrame([("a", "1"), ("a", "2"), (None, "1")], "topic string, slice_key string")
    for run, ids in ((1, ["x", "y", None]), (2, ["z"])):
        scores = slices.limit(1).select("*", F.explode(F.array(*map(F.lit, ids))).alias("tweet_id")).select(
            "*", *(F.lit(0.5).alias(c) for c in files.SCORE_COLUMNS), F.lit("NEUTRAL").alias("label"))
        files.write_scores(scores, scratch_dir, run, slices if run == 1 else slices.where("slice_key = '1'"))
    found = files.read_scores(spark, scratch_dir)
    assert [r.tweet_id for r in found.collect()] == ["z"]
    assert "isnull(tweet_id" in found._jdf.queryExecution().optimizedPlan().toString()
