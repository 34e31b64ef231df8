"""The sliced fetch, its resumption, and the landed-response scan."""

import glob
import json
import time

import pytest

from murmur.operators.responses import ingest_responses, ingest_resume
from murmur.operators.selection import slice_schedule
from murmur.session import written
from murmur.sources import fetch as FE
from murmur.sources import tables as T
from tests.oracle import assert_same_rows


def _made_up_service(bad_slice: str | None = None):
    """A stand-in search service: made-up bodies, two posts per slice, one bad slice."""
    def fetch(topic, start_time, end_time, cursor):
        key = start_time[:16].replace("-", "").replace("T", "").replace(":", "")
        if key == bad_slice:
            return 503, json.dumps({"error": "unavailable"})
        body = {"data": [{"id": f"{topic}-{key}-{i}", "created_at": start_time,
                          "author_id": "u1", "text": f"post {i} about {topic}"} for i in range(2)],
                "includes": {"users": [{"id": "u1", "name": "A, \"B\"", "username": "ab",
                                        "verified": True, "location": None}]},
                "meta": {"result_count": 2, "newest_id": None, "oldest_id": None, "next_token": None}}
        return 200, json.dumps(body)
    return fetch


def test_one_response_per_topic_and_slice(spark):
    df = FE.sliced_fetch(spark, _made_up_service(), ["rail strike", "#odd, topic"],
                         "2026-05-04T00:00:00Z", "2026-05-04T02:00:00Z", tasks=3)
    rows = df.select("topic", "slice_key", "status_code", "cursor", "start_time", "end_time",
                     "data", "includes.users", "meta.result_count").collect()
    assert len(rows) == 2 * 9
    assert {(r.topic, r.slice_key) for r in rows} == {
        (t, f"20260504{h:02d}{m:02d}") for t in ("rail strike", "#odd, topic")
        for h in range(3) for m in (0, 15, 30, 45) if h * 60 + m <= 120}
    first = [r for r in rows if r.topic == "rail strike" and r.slice_key == "202605040015"][0]
    assert first.start_time == "2026-05-04T00:15:00Z" and first.end_time == "2026-05-04T00:30:00Z"
    assert first.status_code == 200 and first.cursor is None and first.result_count == 2
    assert [p.id for p in first.data] == ["rail strike-202605040015-0", "rail strike-202605040015-1"]
    assert first.users[0].name == 'A, "B"'
    assert df.schema == FE.SEARCH_RESPONSES


def test_a_slice_fetched_by_two_runs_gives_one_row_for_each_post(spark):
    args = (["heatwave"], "2026-05-04T00:00:00Z", "2026-05-04T01:00:00Z")
    one, two = (written(FE.sliced_fetch(spark, _made_up_service(), *args)) for _ in range(2))
    assert one.union(two).select("request_id").distinct().count() == 10
    assert ingest_responses(one.union(two)).count() == ingest_responses(one).count() == 10


def test_a_stopped_run_resumes_with_what_is_pending(spark):
    args = ("2026-05-04T00:00:00Z", "2026-05-04T01:00:00Z")
    first = written(FE.sliced_fetch(spark, _made_up_service("202605040030"), ["heatwave"], *args, fail_on_error=False)
                    .where("slice_key <> '202605040045'"))  # as if stopped before this slice
    pending = ingest_resume(first, *args)
    second = written(FE.fetch_requests(pending, _made_up_service()))
    assert sorted(r.slice_key for r in second.collect()) == ["202605040030", "202605040045"]
    assert ingest_resume(first.union(second), *args).count() == 0


def test_requests_name_their_page(spark):
    requests = spark.createDataFrame([("a", "202605040000", None), ("a", "202605040000", "p2")], "topic string, slice_key string, cursor string")
    rows = FE.fetch_requests(requests, lambda topic, start, end, cursor: (200, json.dumps({"error": f"{start} {end} {cursor}"}))).collect()
    assert {r.cursor: r.error for r in rows} == {c: f"2026-05-04T00:00:00Z 2026-05-04T00:15:00Z {c}" for c in (None, "p2")}


def test_bad_status_fails_the_run(spark):
    df = FE.sliced_fetch(spark, _made_up_service("202605040030"), ["heatwave"],
                         "2026-05-04T00:00:00Z", "2026-05-04T01:00:00Z")
    with pytest.raises(Exception, match="status 503"):
        df.collect()


def test_bad_status_kept_when_asked(spark):
    df = FE.sliced_fetch(spark, _made_up_service("202605040030"), ["heatwave"],
                         "2026-05-04T00:00:00Z", "2026-05-04T01:00:00Z", fail_on_error=False)
    bad = df.where("status_code <> 200").collect()
    assert [(r.slice_key, r.status_code, r.error, r.data) for r in bad] == [
        ("202605040030", 503, "unavailable", None)]


def test_empty_schedule(spark):
    df = FE.sliced_fetch(spark, _made_up_service(), ["heatwave"],
                         "2026-05-04T01:00:00Z", "2026-05-04T00:00:00Z")
    assert df.count() == 0


def test_landed_responses_round_trip(spark, sf0001, scratch_dir):
    responses = T.search_responses(spark, sf0001)
    responses.write.json(f"{scratch_dir}/landed")
    back = FE.scan_responses(spark, f"{scratch_dir}/landed")
    assert back.schema == responses.schema
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in responses.collect()])


def test_a_run_that_breaks_off_keeps_its_responses_and_the_next_asks_for_the_rest(spark, scratch_dir):
    """The made-up service breaks down at one slice, then answers; its first pages announce one more page each."""
    args, path = ("2026-05-04T00:00:00Z", "2026-05-04T01:00:00Z"), f"{scratch_dir}/collected"

    def service(broken: bool):
        def fetch(topic, start_time, end_time, cursor):
            if broken and start_time.endswith("00:30:00Z"):
                while not glob.glob(f"{path}/part-*"):  # another task ends before
                    time.sleep(0.1)
                raise ConnectionError("the service broke down")
            page = {"data": [{"id": f"{start_time}-{cursor}"}], "meta": {"next_token": None if cursor else "more"}}
            return (500, "{}") if broken and start_time.endswith("00:45:00Z") else (200, json.dumps(page))
        return fetch

    schedule = slice_schedule(spark, *args).selectExpr("'heat' AS topic", "slice_key", "cast(null AS string) AS cursor")
    with pytest.raises(Exception, match="broke down"):
        FE.collect_responses(schedule, service(True), path)
    kept = {(r.slice_key[-4:], r.status_code) for r in FE.collected_responses(spark, path).collect()}
    assert ("0030", 200) not in kept and kept
    done = sum(status == 200 for _, status in kept)
    second = FE.resume_fetch(spark, service(False), path, *args).collect()
    assert len(second) == 5  # the first pages that are pending, and the further ones that the others announce
    third = FE.resume_fetch(spark, service(False), path, *args).collect()
    assert {r.cursor for r in third} == {"more"} and len(third) == 5 - done
    assert FE.resume_fetch(spark, service(False), path, *args).count() == 0
    good = FE.collected_responses(spark, path).where("status_code = 200")
    assert good.count() == good.select("slice_key", "cursor").distinct().count() == 10
