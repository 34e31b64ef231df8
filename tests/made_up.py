"""Search responses made up for the tests."""

import datetime as dt

from murmur.schemas import SEARCH_RESPONSES

MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2026, 5, 4)


def attempt(request_id, slice_no, posts, *, fetched=0, status=200, topic="rail", cursor="first", next_token=None, refs=(), users=()):
    """A fetch attempt. Posts are (id, text) or (id, text, author, references); references are a list of ids."""
    start = START + slice_no * 15 * MINUTE
    data = [{"id": p[0], "created_at": f"{start:%Y-%m-%dT%H:%M:%S}.000Z", "author_id": p[2] if len(p) > 2 else None, "text": p[1],
             "referenced_tweets": [{"type": "retweeted", "id": i} for i in p[3]] if len(p) > 3 else None, "withheld": None} for p in posts]
    good = status == 200
    includes = {"users": [{"id": u, "name": u, "username": name, "verified": False, "location": None} for u, name in users],
                "tweets": [{"id": i, "text": t} for i, t in refs]}
    return (request_id, topic, f"{start:%Y%m%d%H%M}", f"{start:%Y-%m-%dT%H:%M:%SZ}", f"{start + 15 * MINUTE:%Y-%m-%dT%H:%M:%SZ}", cursor,
            status, START + dt.timedelta(days=1, minutes=fetched), (data or None) if good else None, includes if good else None,
            {"result_count": len(posts), "newest_id": None, "oldest_id": None, "next_token": next_token} if good else None, None)


def responses(spark, *attempts):
    return spark.createDataFrame(list(attempts), SEARCH_RESPONSES)
