"""Stream jobs (run to the end of the landed records) against reference SQL on sf0.01."""

import json

import pytest

from murmur.operators import responses as R
from murmur.plans import jobs
from murmur.streaming import consume as C
from murmur.streaming import live as LV
from murmur.streaming import payload as D
from murmur.streaming import publish as P
from tests.oracle import assert_same_rows, check_against_sql, duck_connection

CASES = [
    (jobs.decode_payload, D.DECODE_PAYLOAD_SQL),
    (jobs.stream_record_quarantine, D.STREAM_RECORD_QUARANTINE_SQL),
    (jobs.stream_score, C.STREAM_SCORE_SQL),
    (jobs.stream_fanout, C.STREAM_FANOUT_SQL),
    (jobs.stream_dedup_records, C.STREAM_DEDUP_RECORDS_SQL),
    (jobs.stream_arrival_volume, C.STREAM_ARRIVAL_VOLUME_SQL),
    (jobs.live_mart, LV.LIVE_MART_SQL),
    (jobs.ingest_resume, R.INGEST_RESUME_SQL),
    (jobs.missing_pages, R.MISSING_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    n = check_against_sql(job(spark, sf001), sql, sf001)
    assert n > 0


def test_publish_payloads_parse_to_the_entries(spark, sf001):
    got = [(r.key, r.chunk, json.loads(r.value), r.n_posts) for r in jobs.stream_publish(spark, sf001).collect()]
    want = [(k, c, json.loads(v), n) for k, c, v, n in duck_connection(sf001).sql(P.STREAM_PUBLISH_SQL).fetchall()]
    norm = lambda rows: sorted((k, c, tuple((e["tweet_id"], e["text"]) for e in v), n) for k, c, v, n in rows)
    assert_same_rows(norm(got), norm(want), ordered=True)
    assert all(set(e) == {"tweet_id", "text"} for _, _, v, _ in got for e in v)
