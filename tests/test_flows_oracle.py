"""Whole flows (ingest, scoring, roll-up; CSV export and table load) against reference SQL."""

import pytest

from murmur.operators import mart as M
from murmur.operators.quality import mart_key_check
from murmur.plans import jobs
from murmur.plans import pipeline as PL
from murmur.sources import files, warehouse
from tests.oracle import check_against_sql, duck_connection, assert_same_rows

CASES = [
    (jobs.topic_mart, PL.TOPIC_MART_SQL),
    (jobs.end_to_end, PL.END_TO_END_SQL),
    (jobs.mart_refresh, PL.MART_REFRESH_SQL),
    (jobs.detail_table_load, files.DETAIL_TABLE_LOAD_SQL),
    (jobs.mart_table_load, warehouse.MART_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert check_against_sql(job(spark, sf001), sql, sf001) > 0


def test_second_load_appends_the_same_rows(spark, sf0001, scratch_dir):
    detail = M.detail_join(*jobs._posts_and_scores(spark, sf0001))
    files.write_detail_csv(detail, f"{scratch_dir}/csv")
    warehouse.define_detail_table(spark, "detail_twice", scratch_dir)
    for _ in range(2):
        rows = files.detail_table_rows(files.read_detail_csv(spark, f"{scratch_dir}/csv"))
        warehouse.append_detail(spark, rows, "detail_twice")
    once = duck_connection(sf0001).sql(files.DETAIL_TABLE_LOAD_SQL).fetchall()
    assert_same_rows([tuple(r) for r in spark.table("detail_twice").collect()], once + once)


def test_end_to_end_scores_each_staged_row_once(spark, sf0001, scratch_dir):
    from murmur.sources import tables as T
    PL.end_to_end(spark, T.search_responses(spark, sf0001), T.lexicon_terms(spark, sf0001), scratch_dir)
    staged = files.read_staging(spark, f"{scratch_dir}/staging").count()
    scored = files.read_scores(spark, f"{scratch_dir}/scores")
    assert scored.count() == staged
    assert scored.select("topic", "slice_key", "tweet_id").distinct().count() == staged


def test_mart_load_matches_by_name_and_refuses_repeated_windows(spark, sf0001, scratch_dir):
    files.write_mart_csv(jobs.sentiment_mart(spark, sf0001), f"{scratch_dir}/mart_csv")
    export = files.read_mart_csv(spark, f"{scratch_dir}/mart_csv")
    warehouse.load_mart(spark, export, "mart_once", scratch_dir)
    with pytest.raises(ValueError):
        warehouse.load_mart(spark, export, "mart_once", scratch_dir)
    table = spark.table("mart_once")
    assert table.columns[:3] == ["window_time", "count_tweets", "avg_positive"]
    once = duck_connection(sf0001).sql(warehouse.MART_TABLE_LOAD_SQL).fetchall()
    assert_same_rows([tuple(r) for r in table.collect()], once)


def test_second_upsert_changes_nothing_and_repair_mends_keys(spark, sf0001):
    name, root = jobs._history_table(spark, sf0001)
    fresh = jobs.sentiment_mart(spark, sf0001)
    assert warehouse.upsert_mart(spark, fresh, name, root).count() > 0
    first = spark.table(name).collect()
    assert warehouse.upsert_mart(spark, fresh, name, root).count() == 0
    assert_same_rows([tuple(r) for r in spark.table(name).collect()], [tuple(r) for r in first])
    assert mart_key_check(jobs.mart_history_repair(spark, sf0001)).count() == 0
