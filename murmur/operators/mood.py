"""Reports on how the mood moves: what drove a change, what the search cap hides, and when to warn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import normalize_place
from murmur.functions.time import parse_iso_time, parse_slice_key
from murmur.operators import mart as M
from murmur.operators.responses import (INGEST_RESPONSES_SQL, ISO_TS_SQL, KEPT_ATTEMPTS_SQL, MISSING_PAGES_SQL, ingest_responses,
                                        kept_attempts, missing_pages, only_fields)
from murmur.operators.scoring import HITS_SQL, LEXICON_SQL, SCORES_SQL, WEIGHTS_SQL, LexiconScorer
from murmur.schemas import LABELS, SLICE_SECONDS
from murmur.session import written

DAY_SECONDS = 86_400


def mood_drivers(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """How much each referenced post, author and place added to the change of the mean positive score
    from one day with rows to the next. Per day and dimension the contributions sum to that change.

    A value's rows count by how far they lie from the earlier day's mean, so a value that only grows
    or shrinks along with the day adds nothing.
    """
    rows = M.timed(staging.select("tweet_id", "created_at", "referenced_tweets", "user_id", "location")).withColumn("day", F.to_date("ts"))
    place = F.nullif(normalize_place("location"), F.lit(""))
    dimensions = F.array(*(F.struct(F.lit(name).alias("dimension"), c.alias("value")) for name, c in (
        ("reference", F.col("referenced_tweets")), ("author", F.col("user_id")), ("place", place))))
    rows = M.scored_rows(rows, scores).select("day", F.inline(dimensions), "_n", "_s_positive")
    values = written(rows.groupBy("day", "dimension", "value").agg(F.sum("_n").alias("n"), F.sum("_s_positive").alias("s")))
    days = values.where("dimension = 'author'").groupBy("day").agg(F.sum("n").alias("all"), F.sum("s").alias("sum"))
    order = Window.orderBy("day")  # one row for each day
    days = written(days.select("day", "all", "sum", *(F.lag(c).over(order).alias(f"{c}_before") for c in ("day", "all", "sum"))))
    none = F.lit(0).cast("bigint")
    earlier = values.join(days.select(F.col("day_before").alias("day"), F.col("day").alias("next")), "day").select(
        F.col("next").alias("day"), "dimension", "value", none, none, "n", "s")
    both = values.select("day", "dimension", "value", "n", "s", none.alias("n_before"), none.alias("s_before")).union(earlier)
    both = both.groupBy("day", "dimension", "value").agg(*(F.sum(c).alias(c) for c in ("n", "s", "n_before", "s_before"))).join(
        days.where("day_before is not null"), "day")
    mean = F.col("sum_before") / F.col("all_before")
    part = (F.col("s") - F.col("n") * mean) / F.col("all") - (F.col("s_before") - F.col("n_before") * mean) / F.col("all_before")
    return both.select("day", "dimension", "value", "n", "n_before", F.round(part / 100, 12).alias("contribution"))


def cap_corrected_mood(responses: DataFrame, lexicon: DataFrame, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each topic's daily volume and mood as they would be without the cap on posts per search.

    The service returns the newest posts first. Where it announced further pages that nobody fetched, the
    posts cover only the end of the slice, from the earliest of them on, and count for all of it at that rate.
    """
    same = ["topic", "slice_key"]
    kept = kept_attempts(responses.withColumn("data", only_fields("id", "created_at")))
    start = parse_slice_key("slice_key")
    posts = kept.select(*same, F.inline("data")).where("id is not null").withColumn("ts", F.unix_micros(parse_iso_time("created_at")))
    into = F.col("ts") - F.unix_micros(start)
    seen = posts.groupBy(*same).agg(F.count_distinct("id").alias("seen"), F.min(F.when((into >= 0) & (into < seconds * 1_000_000), into)).alias("into"))
    cut = missing_pages(responses).select(*same, F.lit(True).alias("cut")).distinct()
    full = F.lit(seconds * 1_000_000.0)
    volume = F.when(F.col("cut") & F.col("into").isNotNull(), F.col("seen") * full / (full - F.col("into"))).otherwise(F.col("seen").cast("double"))
    # Only texts are scored, so no author is read or shuffled, and they are written once, as the scorer goes through them twice.
    authors = F.lit(None).cast(responses.schema["includes"].dataType["users"].dataType).alias("users")
    texts = written(ingest_responses(responses.withColumn("includes", F.struct(authors, "includes.tweets"))).select(*same, "text"))
    labels = LexiconScorer(lexicon).score(texts).groupBy(*same).agg(
        F.count("*").alias("rows"), *(F.count_if(F.col("label") == lab).alias(lab) for lab in LABELS))
    slices = seen.join(cut, same, "left").withColumn("volume", volume).join(labels, same, "left").withColumn("day", F.to_date(start))
    days = slices.groupBy("topic", "day").agg(F.sum("seen").alias("posts_seen"), F.sum("volume").alias("posts_est"), *(
        x for lab in LABELS for x in (F.sum(F.col("volume") * F.col(lab) / F.col("rows")).alias(f"v_{lab}"), F.sum(lab).alias(lab))))
    return days.select("topic", "day", "posts_seen", "posts_est", *(
        F.when(F.col(lab) > 0, F.round(F.col(f"v_{lab}") / F.col("posts_est"), 4)).alias(f"perc_tweet_{lab.lower()}")
        for lab in ("POSITIVE", "NEUTRAL", "NEGATIVE", "MIXED")))


def unusual_windows(windows: DataFrame) -> DataFrame:
    """Windows (window_time, n posts, k negative ones) whose negative share lies more than three standard
    deviations above that of the 24 hours before; none within 24 hours of the first window.

    Windows are looked at by day, each day with the one before it, so no task holds them all.
    """
    first = windows.agg(F.min("window_time")).first()[0]
    at, day = F.unix_seconds("window_time"), F.floor(F.unix_seconds("window_time") / DAY_SECONDS)
    fed = windows.withColumns({"at": at, "own_day": day}).withColumn("day", F.explode(F.array(F.col("own_day"), F.col("own_day") + 1)))
    earlier = Window.partitionBy("day").orderBy("at").rangeBetween(-DAY_SECONDS, -1)
    rows = fed.withColumns({"all": F.sum("n").over(earlier), "bad": F.sum("k").over(earlier)}).where("day = own_day")
    n, k, all_, bad = (F.col(c).cast("decimal(18,0)") for c in ("n", "k", "all", "bad"))
    excess = (k * all_ - n * bad).cast("decimal(19,0)")
    settled = F.col("at") >= (F.unix_seconds(F.lit(first)) + DAY_SECONDS)
    flagged = rows.where(settled & (F.col("all") > 0) & (excess > 0) & (excess * excess > 9 * n * bad * (all_ - bad)))
    return flagged.select("window_time", F.col("n").alias("count_tweets"), M.half_up_ratio("k", "n").alias("perc_tweet_negative"),
                          M.half_up_ratio("bad", "`all`", 0.0).alias("expected_negative"))


# DuckDB reference SQL over views named like the input tables.
MOOD_DRIVERS_SQL = r"""
WITH detail AS (SELECT CAST(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S') AS DATE) AS day, positive, referenced_tweets, user_id,
    nullif(lower(regexp_replace(regexp_replace(location, '\s+', ' ', 'g'), '^ | $', '', 'g')), '') AS place
  FROM staged_posts JOIN post_scores USING (tweet_id)
  WHERE strftime(try_strptime(created_at, '%Y/%m/%d-%H:%M:%S'), '%Y/%m/%d-%H:%M:%S') = created_at),
days AS (SELECT day, count(*) AS c, sum(positive) AS s, lag(day) OVER (ORDER BY day) AS before FROM detail GROUP BY day),
vals AS (SELECT day, dimension, value, count(*) AS n, sum(positive) AS s FROM (
  SELECT day, 'reference' AS dimension, referenced_tweets AS value, positive FROM detail UNION ALL SELECT day, 'author', user_id, positive FROM detail
  UNION ALL SELECT day, 'place', place, positive FROM detail) GROUP BY ALL),
keys AS (SELECT day, dimension, value FROM vals UNION SELECT d.day, dimension, value FROM vals v JOIN days d ON d.before = v.day)
SELECT k.day, k.dimension, k.value, coalesce(v.n, 0) AS n, coalesce(b.n, 0) AS n_before,
       round((coalesce(v.s, 0) - coalesce(v.n, 0) * e.s / e.c) / d.c - (coalesce(b.s, 0) - coalesce(b.n, 0) * e.s / e.c) / e.c, 12) AS contribution
FROM keys k JOIN days d ON d.day = k.day JOIN days e ON e.day = d.before
LEFT JOIN vals v ON (v.day, v.dimension) = (k.day, k.dimension) AND v.value IS NOT DISTINCT FROM k.value
LEFT JOIN vals b ON (b.day, b.dimension) = (d.before, k.dimension) AND b.value IS NOT DISTINCT FROM k.value"""

CAP_CORRECTED_MOOD_SQL = ("WITH" + KEPT_ATTEMPTS_SQL + """,
posts AS (SELECT topic, slice_key, p.id, (epoch_us(""" + ISO_TS_SQL.format(c="p.created_at") + """) - epoch_us(strptime(slice_key, '%Y%m%d%H%M'))) / 1000000 AS off
          FROM kept, unnest(data) AS u(p) WHERE p.id IS NOT NULL),
seen AS (SELECT topic, slice_key, count(DISTINCT id) AS seen, min(off) FILTER (WHERE off >= 0 AND off < 900) AS off FROM posts GROUP BY ALL),
missing AS (""" + MISSING_PAGES_SQL + """),""" + LEXICON_SQL + """,
h AS (SELECT topic, slice_key, """ + HITS_SQL.format(t="text") + """ FROM (""" + INGEST_RESPONSES_SQL + """), sets), w AS (SELECT *, """ + WEIGHTS_SQL + """ FROM h),
labels AS (SELECT topic, slice_key, label FROM (SELECT topic, slice_key, """ + SCORES_SQL + """ FROM w)),
slices AS (SELECT *, CAST(strptime(slice_key, '%Y%m%d%H%M') AS DATE) AS day, CASE WHEN off IS NOT NULL
    AND (topic, slice_key) IN (SELECT (topic, slice_key) FROM missing) THEN seen * 900 / (900 - off) ELSE seen END AS volume FROM seen),
shares AS (SELECT topic, slice_key, """ + ", ".join(f"count(*) FILTER (WHERE label = '{lab}') AS {lab}" for lab in LABELS) + """, count(*) AS rows FROM labels GROUP BY ALL)
SELECT topic, day, CAST(sum(seen) AS BIGINT) AS posts_seen, sum(volume) AS posts_est, """
    + ", ".join(f"CASE WHEN sum({lab}) > 0 THEN round(sum(volume * {lab} / rows) / sum(volume), 4) END AS perc_tweet_{lab.lower()}"
                for lab in ("POSITIVE", "NEUTRAL", "NEGATIVE", "MIXED")) + """
FROM slices LEFT JOIN shares USING (topic, slice_key) GROUP BY topic, day""")
