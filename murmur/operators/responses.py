"""From raw search responses to staging rows.

A response row is one fetch attempt: a page of at most 100 posts plus the
authors and referenced posts the service sent along. Author and reference
lookups stay inside the response row (higher-order functions over its own
arrays), so they need no join and no shuffle.

The choice of the latest attempt, the repeat removal and the per-reference
dedup each keep one row per group. They run on narrow rows (ids, reference,
time, position) as ``row_number() == 1`` filters, which Spark runs as a group
limit in every map task before the shuffle and again after it, so a page fetched very
often, a post repeated on many pages or a post retweeted by a third of a slice
never gathers its copies in one task. The surviving positions are then joined
back to the full response rows once, on the unique ``request_id``, and the
wide post columns are built inside each response row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import first_reference_id, sanitize_text
from murmur.functions.time import format_staging_time, parse_iso_time, time_bucket
from murmur.schemas import STAGING_COLUMNS, WINDOW_SECONDS

AUTHOR_FIELDS = ("name", "user_id", "username", "verified", "location")
STAGING_OUTPUT = STAGING_COLUMNS + ("slice_key", "topic")


def successful_attempts(responses: DataFrame) -> DataFrame:
    """Attempts that returned status 200, retries included."""
    return responses.where(F.col("status_code") == 200)


def _latest_first() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("request_id").desc()]


def pick_per_group(df: DataFrame, keys: list[str], order: list[Column], largest: bool = False
                   ) -> DataFrame:
    """One row per group of ``keys``: the one with the smallest (or largest) ``order`` tuple.

    Written as ``row_number() == 1``, which Spark runs as a group limit in every map task
    before the shuffle and again after it, so a hot group arrives as at most one row per
    map task. ``order`` must be unique within a group for the choice to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*[c.desc() if largest else c.asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


PAGE_KEYS = ["topic", "slice_key", "cursor"]


def _latest_pages(attempts: DataFrame) -> DataFrame:
    """Of status-200 attempts sharing (topic, slice_key, cursor), the latest ``fetched_at``
    (ties: greatest ``request_id``); any further columns of ``attempts`` ride along."""
    return pick_per_group(attempts, PAGE_KEYS, [F.col("fetched_at"), F.col("request_id")], largest=True)


def kept_attempts(responses: DataFrame) -> DataFrame:
    """The attempts ingest uses: status 200, and of attempts sharing (topic, slice_key, cursor)
    only the latest ``fetched_at`` (ties: greatest ``request_id``).

    The choice runs on narrow rows; the full rows are then kept by a semi join on the
    unique ``request_id``.
    """
    ok = successful_attempts(responses)
    winners = _latest_pages(ok.select("request_id", *PAGE_KEYS, "fetched_at")).select("request_id")
    return ok.join(winners, "request_id", "left_semi")


def first_attempts(responses: DataFrame) -> DataFrame:
    """The earliest attempt (``fetched_at``, then ``request_id``) of each page, failed or not."""
    first = pick_per_group(responses.select("request_id", *PAGE_KEYS, "fetched_at"), PAGE_KEYS,
                           [F.col("fetched_at"), F.col("request_id")])
    return responses.join(first.select("request_id"), "request_id", "left_semi")


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Attempts ingest must not use: ``failed`` (status not 200) or ``superseded`` (a later
    status-200 attempt of the same topic, slice and cursor exists)."""
    keys = ["topic", "slice_key", "cursor"]
    attempts = responses.select("request_id", *keys, "status_code",
                                (F.col("status_code") == 200).alias("_ok"))
    latest = _latest_pages(successful_attempts(responses).select("request_id", *keys, "fetched_at")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("request_id").alias("_latest"))
    same = [attempts[k].eqNullSafe(latest[f"_{k}"]) for k in keys]
    j = attempts.join(latest, same[0] & same[1] & same[2], "left")
    out = j.where(~F.col("_ok") | (F.col("request_id") != F.col("_latest")))
    reason = F.when(~F.col("_ok"), "failed").otherwise("superseded")
    return out.select("request_id", "topic", "slice_key", "cursor", "status_code",
                      reason.alias("reason"))


def _post_lookups(positional: bool, keep: Column | None = None) -> Column:
    """Each element of ``data`` (only the positions in ``keep``, when given) with its position,
    its author entry and its first referenced post, looked up once inside its own response row.

    The lookups are evaluated once per post; the flat columns are taken from the result
    afterwards, since a lambda's repeated sub-expressions are not shared.
    """
    users = F.col("includes.users")
    refs = F.col("includes.tweets")
    indexed = F.transform(F.col("data"), lambda p, i: F.struct(i.alias("pos"), p.alias("p")))
    if keep is not None:
        indexed = F.filter(indexed, lambda e: F.array_contains(keep, e["pos"]))

    def lookup(e: Column) -> Column:
        p, i = e["p"], e["pos"]
        if positional:
            author = F.get(users, i)
        else:
            author = F.get(F.filter(users, lambda u: u["id"] == p["author_id"]), 0)
        ref = first_reference_id(p["referenced_tweets"])
        hit = F.get(F.filter(refs, lambda t: t["id"] == ref), 0)
        return F.struct(i.alias("pos"), p.alias("p"), author.alias("a"), ref.alias("ref"), hit.alias("hit"))

    return F.transform(indexed, lookup)


def _post_fields() -> list[Column]:
    return [
        F.col("pos"), F.col("p.id").alias("tweet_id"), F.col("p.created_at").alias("created_at"),
        F.col("p.author_id").alias("author_id"), F.col("p.text").alias("text"),
        F.col("p.referenced_tweets").alias("referenced_list"), F.col("ref"),
        F.col("hit.text").alias("ref_text"), F.col("hit").isNotNull().alias("ref_found"),
        F.col("a.name").alias("name"), F.col("a.id").alias("user_id"),
        F.col("a.username").alias("username"), F.col("a.verified").alias("verified"),
        F.col("a.location").alias("location"),
    ]


ATTEMPT_FIELDS = ["request_id", "topic", "slice_key", "cursor", "fetched_at"]


def enriched_posts(attempts: DataFrame, positional: bool = False, keep: Column | None = None
                   ) -> DataFrame:
    """One row per post of each attempt, with author and reference looked up in the same response."""
    return attempts.select(*ATTEMPT_FIELDS, F.inline(_post_lookups(positional, keep))).select(
        *ATTEMPT_FIELDS, *_post_fields())


# --- the unnesting steps on their own ---------------------------------------------------------

def flatten_posts(responses: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every status-200 attempt, with its position."""
    ok = successful_attempts(responses)
    return ok.select("request_id", "topic", "slice_key", F.posexplode("data").alias("pos", "p")).select(
        "request_id", "pos", F.col("p.id").alias("tweet_id"), F.col("p.created_at").alias("created_at"),
        F.col("p.author_id").alias("author_id"), F.col("p.text").alias("text"), "topic", "slice_key",
        F.col("p.referenced_tweets").alias("referenced_tweets"))


def flatten_users(responses: DataFrame) -> DataFrame:
    """One row per element of ``includes.users`` of every status-200 attempt."""
    ok = successful_attempts(responses)
    return ok.select("request_id", "slice_key", F.posexplode("includes.users").alias("pos", "u")).select(
        "request_id", "slice_key", "pos", F.col("u.id").alias("user_id"), F.col("u.name").alias("name"),
        F.col("u.username").alias("username"), F.col("u.verified").alias("verified"),
        F.col("u.location").alias("location"))


def flatten_refs(responses: DataFrame) -> DataFrame:
    """One row per element of ``includes.tweets`` (the referenced posts) of every status-200 attempt."""
    ok = successful_attempts(responses)
    return ok.select("request_id", "slice_key", F.posexplode("includes.tweets").alias("pos", "t")).select(
        "request_id", "slice_key", "pos", F.col("t.id").alias("id"), F.col("t.text").alias("ref_text"))


def author_join(responses: DataFrame, positional: bool = False) -> DataFrame:
    """Each post of every status-200 attempt with its author from the same response.

    By default the author is the first user entry whose id equals ``author_id``. With
    ``positional`` the i-th post takes the i-th user entry whatever its id, which is what
    the original single-machine ingest did.
    """
    posts = enriched_posts(successful_attempts(responses), positional)
    return posts.select("request_id", "pos", "tweet_id", "created_at", "author_id", "text",
                        *AUTHOR_FIELDS)


def restore_full_text(responses: DataFrame, on_missing: str = "own") -> DataFrame:
    """Replace a referencing post's text with the referenced post's full text from the same response.

    When the referenced post is absent the post keeps its own text (``on_missing='own'``) or
    gets the string ``nan`` (``'nan'``), as the original ingest produced.
    """
    if on_missing not in ("own", "nan"):
        raise ValueError("on_missing must be 'own' or 'nan'")
    posts = enriched_posts(successful_attempts(responses))
    missing = F.col("text") if on_missing == "own" else F.lit("nan")
    text = (F.when(F.col("ref").isNull(), F.col("text"))
             .when(F.col("ref_found"), F.col("ref_text"))
             .otherwise(missing))
    return posts.select("request_id", "pos", "tweet_id", F.col("ref").alias("referenced_tweets"),
                        text.alias("text"))


def first_reference_ids(responses: DataFrame) -> DataFrame:
    """Each post's first referenced id and the length of its reference list."""
    ok = successful_attempts(responses)
    p = ok.select("request_id", F.posexplode("data").alias("pos", "p"))
    refs = F.col("p.referenced_tweets")
    return p.select("request_id", "pos", first_reference_id(refs).alias("referenced_tweets"),
                    F.when(refs.isNull(), F.lit(0)).otherwise(F.size(refs)).alias("n_refs"))


def sanitized_texts(responses: DataFrame) -> DataFrame:
    ok = successful_attempts(responses)
    p = ok.select("request_id", F.posexplode("data").alias("pos", "p"))
    return p.select("request_id", "pos", sanitize_text("p.text").alias("clean_text"))


def parsed_iso_times(responses: DataFrame) -> DataFrame:
    ok = successful_attempts(responses)
    p = ok.select("request_id", F.posexplode("data").alias("pos", "p"))
    ts = parse_iso_time("p.created_at")
    return p.select("request_id", "pos", F.col("p.created_at").alias("created_at"),
                    ts.alias("created_ts"), format_staging_time(ts).alias("staging_time"))


# --- dedup, cap and the full ingest -----------------------------------------------------------

def _distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per (topic, slice_key, tweet_id): the copy from the latest attempt, first position."""
    return pick_per_group(posts, ["topic", "slice_key", "tweet_id"],
                          [F.col("fetched_at"), F.col("request_id"), -F.col("pos")], largest=True)


def _oldest_per_reference(posts: DataFrame) -> DataFrame:
    """Per (topic, slice_key, ref) keep the oldest post (ISO time, nulls last, then tweet_id);
    posts without a reference all stay, each being a group of its own."""
    solo = posts.withColumn("_solo", F.when(F.col("ref").isNull(), F.col("tweet_id")))
    oldest = pick_per_group(solo, ["topic", "slice_key", "ref", "_solo"],
                            [F.col("iso_ts").isNull(), F.col("iso_ts"), F.col("tweet_id")])
    return oldest.drop("_solo")


def only_fields(*names: str) -> Column:
    """The posts of a response with these fields only, so that the scan reads no others."""
    return F.transform(F.arrays_zip(*(F.col(f"data.{name}") for name in names)), lambda p: F.struct(
        *(p[name].alias(name) for name in names)))


def _narrow_posts(responses: DataFrame) -> DataFrame:
    """One narrow row per post of each kept attempt: ids, first reference, time and position."""
    ok = successful_attempts(responses)
    narrow = F.transform(only_fields("id", "created_at", "referenced_tweets"), lambda p, i: F.struct(
        i.alias("pos"), p["id"].alias("tweet_id"), p["created_at"].alias("created_at"),
        first_reference_id(p["referenced_tweets"]).alias("ref")))
    pages = _latest_pages(ok.select("request_id", *PAGE_KEYS, "fetched_at", narrow.alias("_posts")))
    return pages.select("request_id", "topic", "slice_key", "fetched_at", F.inline("_posts")).withColumn(
        "iso_ts", parse_iso_time("created_at"))


def _surviving(posts: DataFrame, compat: bool) -> DataFrame:
    """The posts the ingest keeps, as narrow rows."""
    if compat:
        order = [F.col("fetched_at"), F.col("request_id"), F.col("pos")]
        first = pick_per_group(posts, ["topic", "slice_key", "ref"], order)
        return pick_per_group(first, ["topic", "slice_key", "tweet_id"], order)
    return _oldest_per_reference(_distinct_posts(posts))


def _kept_posts(responses: DataFrame, compat: bool = False) -> DataFrame:
    """The surviving posts with their wide columns (author, reference text), built inside the
    response row after one join of the surviving positions on ``request_id``."""
    survivors = _surviving(_narrow_posts(responses), compat)
    keep = survivors.groupBy("request_id").agg(F.collect_list("pos").alias("_keep"))
    full = successful_attempts(responses).join(keep, "request_id", "inner")
    return enriched_posts(full, positional=compat, keep=F.col("_keep")).withColumn(
        "iso_ts", parse_iso_time("created_at"))


def dedup_by_reference(responses: DataFrame) -> DataFrame:
    """Posts of kept attempts with one post per referenced post and slice, the oldest."""
    kept = _surviving(_narrow_posts(responses), compat=False)
    return kept.select("topic", "slice_key", "tweet_id", F.col("ref").alias("referenced_tweets"),
                       "created_at")


def slice_cap(responses: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` posts per (topic, slice_key), the newest (ISO time descending, nulls last,
    then tweet_id descending), with their rank. Spark evaluates the rank filter as a
    per-partition group limit before the exchange."""
    ok = kept_attempts(responses.withColumn("data", only_fields("id", "created_at")))
    p = ok.select("topic", "slice_key", F.inline(F.transform(
        "data", lambda x: F.struct(x["id"].alias("tweet_id"), x["created_at"].alias("created_at")))))
    p = p.groupBy("topic", "slice_key", "tweet_id").agg(
        F.max(parse_iso_time("created_at")).alias("iso_ts"))
    w = Window.partitionBy("topic", "slice_key").orderBy(
        F.col("iso_ts").desc_nulls_last(), F.col("tweet_id").desc())
    ranked = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("topic", "slice_key", "tweet_id", "rank")


def _staging_rows(posts: DataFrame, text: Column) -> DataFrame:
    return posts.select(
        "tweet_id", format_staging_time("iso_ts").alias("created_at"), sanitize_text(text).alias("text"),
        F.col("ref").alias("referenced_tweets"), *AUTHOR_FIELDS, "slice_key", "topic")


def ingest_responses(responses: DataFrame) -> DataFrame:
    """Clean staging rows from raw responses.

    Kept attempts only; one row per (topic, slice_key, tweet_id); per referenced post and
    slice only the oldest post; the referenced post's full text where the response has it;
    the author by id; text cleaned to printable ASCII; time in the staging layout.
    """
    kept = _kept_posts(responses)
    text = F.when(F.col("ref").isNotNull() & F.col("ref_found"), F.col("ref_text")).otherwise(F.col("text"))
    return _staging_rows(kept, text)


def ingest_responses_compat(responses: DataFrame) -> DataFrame:
    """Staging rows exactly as the original single-machine ingest produced them.

    Users attach to posts by position; per slice only the first post in response order
    survives for each reference value, all originals (NULL reference) counting as one value;
    a referencing post whose referenced text is absent reads ``nan``. Pages of one slice are
    taken in fetch order.
    """
    once = _kept_posts(responses, compat=True)
    text = (F.when(F.col("ref").isNull(), F.col("text"))
             .when(F.col("ref_found"), F.col("ref_text"))
             .otherwise(F.lit("nan")))
    return _staging_rows(once, text)


def ingest_counts(staging: DataFrame) -> DataFrame:
    """Rows kept per (topic, slice_key), plus one total row with both keys NULL."""
    per_slice = staging.groupBy("topic", "slice_key").agg(F.count(F.lit(1)).alias("rows"))
    none = F.lit(None).cast("string")
    return per_slice.union(per_slice.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
                           .select(none.alias("topic"), none.alias("slice_key"), "rows"))


def topic_window_volume(responses: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct posts and authors per topic and window of post time, from kept attempts."""
    ok = kept_attempts(responses.withColumn("data", only_fields("id", "author_id", "created_at")))
    p = ok.select("topic", F.inline(F.transform("data", lambda x: F.struct(
        x["id"].alias("tweet_id"), x["author_id"].alias("author_id"),
        parse_iso_time(x["created_at"]).alias("ts")))))
    p = p.where(F.col("ts").isNotNull()).withColumn("window_time", time_bucket("ts", seconds))
    return p.groupBy("topic", "window_time").agg(
        F.count_distinct("tweet_id").alias("posts"), F.count_distinct("author_id").alias("authors"))


def missing_pages(responses: DataFrame) -> DataFrame:
    """Further pages that kept attempts announce (``next_token``) and nobody has requested yet, with the
    distinct posts collected so far for their topic and slice, and the earliest of their times.

    A page that was requested and failed is left to ``ingest_resume``.
    """
    same_slice = ["topic", "slice_key"]
    kept = kept_attempts(responses.withColumn("data", only_fields("id", "created_at")))
    announced = kept.where("meta.next_token is not null").select(*same_slice, F.col("meta.next_token").alias("cursor")).distinct()
    missing = announced.join(responses.select(*PAGE_KEYS), PAGE_KEYS, "left_anti")
    posts = kept.join(missing, same_slice, "left_semi").select(*same_slice, F.inline("data")).where("id is not null")
    so_far = posts.groupBy(*same_slice).agg(F.count_distinct("id").alias("posts_so_far"),
                                            F.min(parse_iso_time("created_at")).alias("oldest_so_far"))
    return missing.join(so_far, same_slice, "left").select(
        *PAGE_KEYS, F.coalesce("posts_so_far", F.lit(0).cast("bigint")).alias("posts_so_far"), "oldest_so_far")


# DuckDB reference SQL over views named like the input tables.
ISO_TS_SQL = r"""CASE WHEN regexp_full_match({c}, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}})(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$')
  THEN timezone('UTC', try_cast(
    regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}})(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$', 1)
    || '.' || rpad(substr(regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}})(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$', 2), 2, 6), 6, '0')
    || replace(regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}})(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$', 3), 'Z', '+00:00')
    AS TIMESTAMPTZ)) END"""

KEPT_ATTEMPTS_SQL = """
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, slice_key, cursor
                                 ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM search_responses WHERE status_code = 200) WHERE rn = 1
)"""

POSTS_OF_SQL = """
SELECT a.request_id, a.topic, a.slice_key, a.fetched_at, CAST(u.pos - 1 AS INTEGER) AS pos,
       u.p.id AS tweet_id, u.p.created_at AS created_at, u.p.author_id AS author_id, u.p.text AS text,
       u.p.referenced_tweets AS referenced_list, u.p.referenced_tweets[1].id AS ref,
       list_filter(a.includes.tweets, lambda t: t.id = u.p.referenced_tweets[1].id) AS ref_matches,
       list_filter(a.includes.users, lambda x: x.id = u.p.author_id)[1] AS author,
       a.includes.users[u.pos] AS positional_author
FROM {src} a, unnest(a.data) WITH ORDINALITY AS u(p, pos)"""

OK_ATTEMPTS_SQL = "(SELECT * FROM search_responses WHERE status_code = 200)"

FLATTEN_POSTS_SQL = """
SELECT request_id, pos, tweet_id, created_at, author_id, text, topic, slice_key,
       referenced_list AS referenced_tweets
FROM (""" + POSTS_OF_SQL.format(src=OK_ATTEMPTS_SQL) + ")"

FLATTEN_USERS_SQL = """
SELECT a.request_id, a.slice_key, CAST(u.pos - 1 AS INTEGER) AS pos, u.x.id AS user_id, u.x.name AS name,
       u.x.username AS username, u.x.verified AS verified, u.x.location AS location
FROM search_responses a, unnest(a.includes.users) WITH ORDINALITY AS u(x, pos)
WHERE a.status_code = 200"""

FLATTEN_REFS_SQL = """
SELECT a.request_id, a.slice_key, CAST(u.pos - 1 AS INTEGER) AS pos, u.x.id AS id, u.x.text AS ref_text
FROM search_responses a, unnest(a.includes.tweets) WITH ORDINALITY AS u(x, pos)
WHERE a.status_code = 200"""

AUTHOR_JOIN_SQL = """
SELECT request_id, pos, tweet_id, created_at, author_id, text, author.name AS name,
       author.id AS user_id, author.username AS username, author.verified AS verified,
       author.location AS location
FROM (""" + POSTS_OF_SQL.format(src=OK_ATTEMPTS_SQL) + ")"

AUTHOR_JOIN_POSITIONAL_SQL = """
SELECT request_id, pos, tweet_id, created_at, author_id, text, positional_author.name AS name,
       positional_author.id AS user_id, positional_author.username AS username,
       positional_author.verified AS verified, positional_author.location AS location
FROM (""" + POSTS_OF_SQL.format(src=OK_ATTEMPTS_SQL) + ")"

RESTORE_FULL_TEXT_SQL = """
SELECT request_id, pos, tweet_id, ref AS referenced_tweets,
       CASE WHEN ref IS NULL THEN text WHEN len(ref_matches) > 0 THEN ref_matches[1].text ELSE text END
         AS text
FROM (""" + POSTS_OF_SQL.format(src=OK_ATTEMPTS_SQL) + ")"

FIRST_REFERENCE_ID_SQL = """
SELECT request_id, pos, ref AS referenced_tweets,
       CAST(coalesce(len(referenced_list), 0) AS INTEGER) AS n_refs
FROM (""" + POSTS_OF_SQL.format(src=OK_ATTEMPTS_SQL) + ")"

SANITIZE_TEXT_SQL = """
SELECT request_id, pos, regexp_replace(text, '[^ !#-~]', ' ', 'g') AS clean_text
FROM (""" + POSTS_OF_SQL.format(src=OK_ATTEMPTS_SQL) + ")"

PARSE_ISO_TIME_SQL = """
SELECT request_id, pos, created_at, ts AS created_ts, strftime(ts, '%Y/%m/%d-%H:%M:%S') AS staging_time
FROM (SELECT *, """ + ISO_TS_SQL.format(c="created_at") + """ AS ts
      FROM (""" + POSTS_OF_SQL.format(src=OK_ATTEMPTS_SQL) + "))"

KEPT_POSTS_SQL = ("WITH" + KEPT_ATTEMPTS_SQL + """,
posts AS (SELECT *, """ + ISO_TS_SQL.format(c="created_at") + """ AS iso_ts
          FROM (""" + POSTS_OF_SQL.format(src="kept") + """)),
uniq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, slice_key, tweet_id
                                   ORDER BY fetched_at DESC, request_id DESC, pos) AS rn1 FROM posts)
         WHERE rn1 = 1),
dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, slice_key, ref
                                   ORDER BY iso_ts ASC NULLS LAST, tweet_id ASC) AS rn2 FROM uniq)
          WHERE ref IS NULL OR rn2 = 1)""")

DEDUP_BY_REFERENCE_SQL = KEPT_POSTS_SQL + """
SELECT topic, slice_key, tweet_id, ref AS referenced_tweets, created_at FROM dedup"""

INGEST_RESPONSES_SQL = KEPT_POSTS_SQL + """
SELECT tweet_id, strftime(iso_ts, '%Y/%m/%d-%H:%M:%S') AS created_at,
       regexp_replace(CASE WHEN ref IS NOT NULL AND len(ref_matches) > 0 THEN ref_matches[1].text
                           ELSE text END, '[^ !#-~]', ' ', 'g') AS text,
       ref AS referenced_tweets, author.name AS name, author.id AS user_id,
       author.username AS username, author.verified AS verified, author.location AS location,
       slice_key, topic
FROM dedup"""

INGEST_COUNTS_SQL = "WITH staging AS (" + INGEST_RESPONSES_SQL + """)
SELECT topic, slice_key, count(*) AS rows FROM staging GROUP BY GROUPING SETS ((topic, slice_key), ())"""

INGEST_RESPONSES_COMPAT_SQL = ("WITH" + KEPT_ATTEMPTS_SQL + """,
posts AS (SELECT *, """ + ISO_TS_SQL.format(c="created_at") + """ AS iso_ts
          FROM (""" + POSTS_OF_SQL.format(src="kept") + """)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, slice_key, ref
                                    ORDER BY fetched_at, request_id, pos) AS rn1 FROM posts)
           WHERE rn1 = 1),
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, slice_key, tweet_id
                                  ORDER BY fetched_at, request_id, pos) AS rn2 FROM firsts)
         WHERE rn2 = 1)
SELECT tweet_id, strftime(iso_ts, '%Y/%m/%d-%H:%M:%S') AS created_at,
       regexp_replace(CASE WHEN ref IS NULL THEN text WHEN len(ref_matches) > 0 THEN ref_matches[1].text
                           ELSE 'nan' END, '[^ !#-~]', ' ', 'g') AS text,
       ref AS referenced_tweets, positional_author.name AS name, positional_author.id AS user_id,
       positional_author.username AS username, positional_author.verified AS verified,
       positional_author.location AS location, slice_key, topic
FROM once""")

SLICE_CAP_SQL = ("WITH" + KEPT_ATTEMPTS_SQL + """,
posts AS (SELECT topic, slice_key, tweet_id, max(""" + ISO_TS_SQL.format(c="created_at") + """) AS iso_ts
          FROM (""" + POSTS_OF_SQL.format(src="kept") + """) GROUP BY topic, slice_key, tweet_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic, slice_key
                          ORDER BY iso_ts DESC NULLS LAST, tweet_id DESC) AS INTEGER) AS rank FROM posts)
SELECT topic, slice_key, tweet_id, rank FROM ranked WHERE rank <= 100""")

RESPONSE_QUARANTINE_SQL = """
SELECT request_id, topic, slice_key, cursor, status_code,
       CASE WHEN status_code <> 200 THEN 'failed' ELSE 'superseded' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY topic, slice_key, cursor, status_code = 200
                                   ORDER BY fetched_at DESC, request_id DESC) AS rn
      FROM search_responses)
WHERE status_code <> 200 OR rn > 1"""

TOPIC_WINDOW_VOLUME_SQL = ("WITH" + KEPT_ATTEMPTS_SQL + """,
posts AS (SELECT topic, tweet_id, author_id, """ + ISO_TS_SQL.format(c="created_at") + """ AS ts
          FROM (""" + POSTS_OF_SQL.format(src="kept") + """))
SELECT topic, make_timestamp((CAST(floor(epoch(ts)) AS BIGINT) - ((CAST(floor(epoch(ts)) AS BIGINT) % 900) + 900) % 900)
                             * 1000000) AS window_time,
       count(DISTINCT tweet_id) AS posts, count(DISTINCT author_id) AS authors
FROM posts WHERE ts IS NOT NULL GROUP BY ALL""")


def ingest_resume(responses: DataFrame, start, end, freq_seconds: int = 900) -> DataFrame:
    """What a stopped ingest still has to fetch.

    One row per (topic, slice_key, cursor) with no status-200 attempt (with its attempt
    count and latest status and time), and one row with a NULL cursor per scheduled
    (topic, slice) never tried. The schedule is each topic's slices ``start + k*freq <= end``,
    generated per topic row, so it needs no join of topics with slices.
    """
    from murmur.operators.selection import to_utc
    s, e = to_utc(start), to_utc(end)
    n = 0 if s > e else int((e - s).total_seconds() // freq_seconds) + 1
    base = int(s.timestamp())
    topics = responses.select("topic").distinct()
    sched = topics.select("topic", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k")) if n else \
        topics.select("topic", F.lit(None).cast("int").alias("_k")).where(F.lit(False))
    sched = sched.select("topic", F.date_format(
        F.timestamp_seconds(F.lit(base) + F.col("_k") * freq_seconds), "yyyyMMddHHmm").alias("slice_key"))
    attempts = responses.groupBy("topic", "slice_key", "cursor").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("status_code") == 200).cast("int")).alias("_ok"),
        F.max(F.struct("fetched_at", "request_id", "status_code")).alias("_last"))
    pending = attempts.where(F.col("_ok") == 0).join(sched, ["topic", "slice_key"], "left_semi").select(
        "topic", "slice_key", "cursor", "attempts", F.col("_last.status_code").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"))
    tried = attempts.select("topic", "slice_key").distinct()
    never = sched.join(tried, ["topic", "slice_key"], "left_anti").select(
        "topic", "slice_key", F.lit(None).cast("string").alias("cursor"), F.lit(0).cast("long").alias("attempts"),
        F.lit(None).cast("int").alias("last_status"), F.lit(None).cast("timestamp").alias("last_fetched_at"))
    return pending.unionByName(never)


INGEST_RESUME_SQL = """
WITH topics AS (SELECT DISTINCT topic FROM search_responses),
sched AS (SELECT topic, strftime(s, '%Y%m%d%H%M') AS slice_key FROM topics,
          unnest(generate_series(TIMESTAMP '2026-05-04 00:00:00', TIMESTAMP '2026-05-11 23:45:00',
                                 INTERVAL 900 SECOND)) AS g(s)),
a AS (SELECT topic, slice_key, cursor, count(*) AS attempts, max(CAST(status_code = 200 AS INTEGER)) AS ok,
             arg_max(status_code, (fetched_at, request_id)) AS last_status,
             timezone('UTC', max(fetched_at)) AS last_fetched_at
      FROM search_responses GROUP BY ALL)
SELECT topic, slice_key, cursor, attempts, last_status, last_fetched_at FROM a
WHERE ok = 0 AND (topic, slice_key) IN (SELECT (topic, slice_key) FROM sched)
UNION ALL
SELECT topic, slice_key, NULL, 0, NULL, NULL FROM sched
WHERE (topic, slice_key) NOT IN (SELECT (topic, slice_key) FROM a)"""

MISSING_PAGES_SQL = "WITH" + KEPT_ATTEMPTS_SQL + """,
posts AS (SELECT topic, slice_key, count(DISTINCT p.id) AS posts_so_far, min(""" + ISO_TS_SQL.format(c="p.created_at") + """) AS oldest_so_far
          FROM kept, unnest(data) AS u(p) WHERE p.id IS NOT NULL GROUP BY ALL)
SELECT topic, slice_key, cursor, coalesce(posts_so_far, 0) AS posts_so_far, oldest_so_far
FROM (SELECT DISTINCT topic, slice_key, meta.next_token AS cursor FROM kept WHERE meta.next_token IS NOT NULL) k
LEFT JOIN posts USING (topic, slice_key)
WHERE NOT EXISTS (SELECT 1 FROM search_responses r WHERE (r.topic, r.slice_key, r.cursor) = (k.topic, k.slice_key, k.cursor))"""
