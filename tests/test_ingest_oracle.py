"""Ingest from raw responses against reference SQL on the sf0.01 tables."""

import pytest

from murmur.operators import responses as R
from murmur.plans import jobs
from tests.oracle import check_against_sql

CASES = [
    (jobs.flatten_posts, R.FLATTEN_POSTS_SQL),
    (jobs.flatten_users, R.FLATTEN_USERS_SQL),
    (jobs.flatten_refs, R.FLATTEN_REFS_SQL),
    (jobs.author_join, R.AUTHOR_JOIN_SQL),
    (jobs.author_join_positional, R.AUTHOR_JOIN_POSITIONAL_SQL),
    (jobs.restore_full_text, R.RESTORE_FULL_TEXT_SQL),
    (jobs.first_reference_id, R.FIRST_REFERENCE_ID_SQL),
    (jobs.sanitize_text, R.SANITIZE_TEXT_SQL),
    (jobs.parse_iso_time, R.PARSE_ISO_TIME_SQL),
    (jobs.dedup_by_reference, R.DEDUP_BY_REFERENCE_SQL),
    (jobs.slice_cap, R.SLICE_CAP_SQL),
    (jobs.ingest_responses, R.INGEST_RESPONSES_SQL),
    (jobs.ingest_responses_compat, R.INGEST_RESPONSES_COMPAT_SQL),
    (jobs.ingest_counts, R.INGEST_COUNTS_SQL),
    (jobs.response_quarantine, R.RESPONSE_QUARANTINE_SQL),
    (jobs.topic_window_volume, R.TOPIC_WINDOW_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    n = check_against_sql(job(spark, sf001), sql, sf001)
    assert n > 0
