"""Cases worked out by hand. All posts, accounts and scores are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from murmur.operators import mart, quality, reports, responses, selection
from murmur.schemas import DETAIL, MART, SCORES, STAGING_FILE
from murmur.sources import fetch, files

USERS = [{"id": "1", "name": "One", "username": "u1", "verified": True, "location": "Oslo, NO"},
         {"id": "2", "name": 'Two "T"', "username": "u2", "verified": False},
         {"id": "3", "name": "Three", "username": "u3", "verified": False}]


def _post(post_id, time, author, text, *refs):
    return {"id": post_id, "created_at": f"2024-01-01T{time}Z", "author_id": author, "text": text,
            **({"referenced_tweets": [{"id": r} for r in refs]} if refs else {})}


POSTS = [_post("106", "00:14:59.900", "1", 'fine "day"\né!'), _post("105", "00:12:00.000", "2", "RT cut", "900"),
         _post("104", "00:09:00.000", "1", "my reply", "901", "900"), _post("103", "00:06:00.000", "3", "RT cut", "900"),
         _post("102", "00:03:00.000", "2", "RT gone", "999"), _post("101", "00:00:00.000", "3", "plain")]


def _landed(spark, folder, *bodies):
    """Each body is one response: its slice key and its fields."""
    with open(f"{folder}/responses.json", "w", encoding="utf-8") as out:
        for i, (slice_key, body) in enumerate(bodies):
            out.write(json.dumps({"request_id": f"r{i}", "topic": "t", "slice_key": slice_key, "status_code": 200,
                                  "fetched_at": f"2024-01-01T01:00:{i:02d}Z", **body}) + "\n")
    return fetch.scan_responses(spark, f"{folder}/responses.json")


@pytest.fixture()
def one_slice(spark, scratch_dir):
    return _landed(spark, scratch_dir, ("202401010000", {"data": POSTS, "includes": {
        "users": USERS, "tweets": [{"id": "900", "text": "full😀text"}, {"id": "901", "text": "parent"}]}}))


def _staged(df):
    return [tuple(r) for r in df.select("tweet_id", "created_at", "referenced_tweets", "user_id", "text").orderBy("tweet_id").collect()]


def test_ingest_of_one_slice(one_slice):
    assert _staged(responses.ingest_responses(one_slice)) == [
        ("101", "2024/01/01-00:00:00", None, "3", "plain"),
        ("102", "2024/01/01-00:03:00", "999", "2", "RT gone"),
        ("103", "2024/01/01-00:06:00", "900", "3", "full text"),
        ("104", "2024/01/01-00:09:00", "901", "1", "parent"),
        ("106", "2024/01/01-00:14:59", None, "1", "fine  day   !")]


def test_compatible_ingest_of_one_slice(one_slice):
    assert _staged(responses.ingest_responses_compat(one_slice)) == [
        ("102", "2024/01/01-00:03:00", "999", None, "nan"),
        ("104", "2024/01/01-00:09:00", "901", "3", "parent"),
        ("105", "2024/01/01-00:12:00", "900", "2", "full text"),
        ("106", "2024/01/01-00:14:59", None, "1", "fine  day   !")]


def test_missing_texts_and_caps(one_slice):
    def text_of(df):
        return {r.tweet_id: r.text for r in df.collect()}

    assert text_of(responses.restore_full_text(one_slice))["102"] == "RT gone"
    assert text_of(responses.restore_full_text(one_slice, on_missing="nan"))["102"] == "nan"
    assert responses.slice_cap(one_slice, n=2).count() == 2


def test_responses_without_posts_or_accounts_and_references_in_two_slices(spark, scratch_dir):
    landed = _landed(spark, scratch_dir, ("202401010000", {"data": POSTS[3:4]}), ("202401010015", {}),
                     ("202401010030", {"data": [_post("107", "00:31:00.000", "9", "RT cut", "900")]}))
    assert _staged(responses.ingest_responses(landed)) == [
        ("103", "2024/01/01-00:06:00", "900", None, "RT cut"), ("107", "2024/01/01-00:31:00", "900", None, "RT cut")]


@pytest.fixture()
def scored(spark):
    scores = [("1", .0, .1, .1, .8, "POSITIVE"), ("2", .05, .7, .2, .05, "NEGATIVE"), ("3", .01, .04, .35, .6, "POSITIVE"),
              ("4", .25, .25, .25, .25, "DEBUG"), ("5", .02, .03, .9, .05, "NEUTRAL"), ("6", .6, .2, .1, .1, "MIXED"), ("8", .0, .0, 1., .0, "NEUTRAL")]
    times = {"1": "00:00:00", "2": "00:07:30", "3": "00:14:59", "4": "00:15:00", "5": "00:29:59", "6": "00:45:00", "7": "00:30:00"}
    staged = [{"tweet_id": k, "created_at": f"2024/01/01-{t}", "text": "late" if k == "6" else "on time"} for k, t in times.items()]
    columns = "tweet_id string, mixed double, negative double, neutral double, positive double, label string"
    return (spark.createDataFrame(staged, STAGING_FILE),
            spark.createDataFrame(scores, columns).select(*SCORES.names))


def test_mart_of_an_hour(scored):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    found = mart.sentiment_mart(*scored).select(*MART.names).orderBy("window_time").collect()
    assert [(r.window_time.replace(tzinfo=None), *r[1:]) for r in found] == [
        (at(0), .4833, .28, .2167, .02, 3, None, .6667, .3333, None),
        (at(15), .15, .14, .575, .135, 2, None, None, None, .5),
        (at(45), .1, .2, .1, .6, 1, 1., None, None, None)]
    zeros = mart.window_label_share(*scored, fill_zero=True).collect()
    assert all(v is not None for r in zeros for v in r)


def test_periods_include_their_start_and_leave_out_their_end(scored):
    hour = mart.sentiment_mart(*scored)
    assert reports.range_total(hour, "2024-01-01T00:15:00Z", "2024-01-01T00:45:00Z").first().total == 2
    assert reports.range_label_share(*scored, start="2024-01-01T00:15:00Z", end="2024-01-01T00:45:00Z").first().total == 2
    assert reports.range_avg_scores(*scored, end="2024-01-01T00:15:00Z").first().avg_positive == .4833
    assert reports.range_total(hour, start="2025-01-01").first().total == 0


def test_keywords(scored):
    found = {terms: selection.keyword_filter(scored[0], terms).count() for terms in (("LATE",), ("on", "time"), ("late", "time"), ())}
    assert found == {("LATE",): 1, ("on", "time"): 6, ("late", "time"): 0, (): 7}


def test_schedules(spark):
    rows = selection.slice_schedule(spark, "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z").orderBy("slice_key").collect()
    assert len(rows) == 5 and rows[-1].end_time == "2024-01-01T01:15:00Z"
    assert selection.slice_schedule(spark, "2024-01-02", "2024-01-01").count() == 0


def test_detail_export_keeps_every_string(spark, scratch_dir):
    names = ["a, \"b\"\n c ", "", None, "\\N", "\\\\N", "N", "\\N\n", " \\N"]
    rows = [{"tweet_id": str(i), "name": name, "location": name, "positive": .5} for i, name in enumerate(names)]
    files.write_detail_csv(spark.createDataFrame(rows, DETAIL), f"{scratch_dir}/csv")
    back = files.read_detail_csv(spark, f"{scratch_dir}/csv").orderBy(F.col("tweet_id").cast("int")).collect()
    assert [r.name for r in back] == names == [r.location for r in back]


def test_broken_mart_keys(spark):
    hour = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(None, 1), (hour, 1), (hour, 2), (dt.datetime(2024, 1, 2), 1)], "window_time timestamp, count_tweets int")
    assert quality.mart_key_check(rows).count() == 2
