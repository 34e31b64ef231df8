"""The mart family against reference SQL on the sf0.01 tables."""

import pytest

from murmur.operators import mart as M
from murmur.operators import selection as S
from murmur.plans import jobs
from tests.oracle import check_against_sql

CASES = [
    (jobs.sentiment_mart, M.SENTIMENT_MART_SQL),
    (jobs.window_avg_scores, M.WINDOW_AVG_SCORES_SQL),
    (jobs.window_count, M.WINDOW_COUNT_SQL),
    (jobs.window_label_pivot, M.WINDOW_LABEL_PIVOT_SQL),
    (jobs.window_label_share, M.WINDOW_LABEL_SHARE_SQL),
    (jobs.hourly_mart, M.HOURLY_MART_SQL),
    (jobs.daily_sentiment, M.DAILY_SENTIMENT_SQL),
    (jobs.keyword_mart, M.KEYWORD_MART_SQL),
    (jobs.detail_export, M.DETAIL_EXPORT_SQL),
    (jobs.unique_scores, M.UNIQUE_SCORES_SQL),
    (jobs.detail_join_unique, M.DETAIL_JOIN_UNIQUE_SQL),
    (jobs.keyword_filter, S.KEYWORD_FILTER_SQL),
    (jobs.time_range_filter, S.TIME_RANGE_FILTER_SQL),
    (jobs.parse_staging_time, S.PARSE_STAGING_TIME_SQL),
    (jobs.time_bucket, S.TIME_BUCKET_SQL),
    (jobs.slice_assign, S.SLICE_ASSIGN_SQL),
    (jobs.late_posts, S.LATE_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    n = check_against_sql(job(spark, sf001), sql, sf001)
    assert n > 0
