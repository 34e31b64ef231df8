"""The batch pipeline as separately restartable jobs that hand over through files.

1. ``ingest_job``: responses -> staging files (one folder per topic and slice, a rerun
   replaces its slices), quarantined attempts beside them, stream records, and the
   rows-kept report. Only the slices of this run are counted and published, and nothing
   that is there already is added again.
2. ``scoring_job``: staging -> score files, each staged row of the chosen slices scored once,
   and what each slice adds to the mart's windows.
3. ``mart_job``: staging and score files -> detail CSV, and the slices' parts -> mart CSV.

``end_to_end`` runs the three in order and returns the mart as written. ``refresh`` brings
everything up to date after some slices were fetched again, and touches nothing else. Each job
reads its inputs back from storage, so lineage is cut at every hand-over and a
lost executor only repeats the tasks of the job it belonged to.

The parts are a log: a run appends the parts of its slices under its own number, with one row
for each slice itself, and the latest run of a slice counts. So the mart before and after a run
can both be read at any time, and a run that stopped halfway is simply repeated.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.operators import mart as M
from murmur.operators import responses as R
from murmur.operators import scoring as S
from murmur.operators.scoring import LexiconScorer
from murmur.schemas import MART_COLUMNS, MART_TABLE, WINDOW_SECONDS
from murmur.session import written
from murmur.sources import files, warehouse
from murmur.sources.files import SLICE
from murmur.streaming.publish import publish_records, write_records

PARTS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("slice_key", T.StringType()),
                      T.StructField("window_time", T.TimestampType()), *(T.StructField(c, T.LongType()) for c in M.PART_COLUMNS)])


def ingest_job(spark: SparkSession, responses: DataFrame, staging_path: str,
               quarantine_path: str | None = None, stream_path: str | None = None,
               compat: bool = False) -> DataFrame:
    """Turn responses into staging files; returns rows kept per slice and in total.

    ``responses`` holds all attempts so far of its slices, as the latest good one of each page
    counts. Slices with a good attempt are replaced, and emptied if it has no posts. The ingest is
    computed once; staging files, stream records and counts all come from its written result.
    """
    staging = written((R.ingest_responses_compat if compat else R.ingest_responses)(responses))
    files.write_staging(staging, staging_path, R.successful_attempts(responses).select(*SLICE))
    if quarantine_path:
        files.append_new(R.response_quarantine(responses), quarantine_path, ["request_id", "reason"], within="slice_key")
    if stream_path:
        write_records(publish_records(staging), stream_path)
    return R.ingest_counts(staging)


def scoring_job(spark: SparkSession, staging_path: str, scorer, scores_path: str,
                slices: DataFrame | None = None, parts_path: str | None = None, seconds: int = WINDOW_SECONDS) -> int:
    """Score every staged row once (keyed by topic, slice and post), replacing earlier scores of its slice.

    ``slices`` (columns topic and slice_key) restricts the job to those slices. With ``parts_path``
    their parts of the mart are added to the log there. Returns the number of the run.
    """
    staging = files.read_staging(spark, staging_path, slices)
    scored = written(scorer.score(staging.select(*SLICE, "tweet_id", "created_at", "text")).drop("text"))
    slices, run = scored if slices is None else slices, time.time_ns()
    files.write_scores(scored, scores_path, run, slices)
    if parts_path:
        parts = M.score_parts(M.timed(scored, seconds), [*SLICE, "window_time"])
        files.append_run(parts.coalesce(8), parts_path, run, slices, "parquet")
    return run


def _parts(spark: SparkSession, parts_path: str, until: int | None = None) -> DataFrame:
    """What each slice adds to the windows of the mart, as of the run ``until``."""
    return files.latest_runs(spark, parts_path, PARTS, "parquet", "window_time", until)


def read_mart(spark: SparkSession, parts_path: str, until: int | None = None, windows: DataFrame | None = None) -> DataFrame:
    """The mart of all slices as it was after the run ``until`` (now, unless given), or only some ``windows`` of it."""
    parts = _parts(spark, parts_path, until)
    parts = parts if windows is None else parts.join(windows, "window_time", "left_semi")
    return M.rollup_parts(parts, ["window_time"]).select(*MART_COLUMNS)


def mart_job(spark: SparkSession, staging_path: str, scores_path: str, parts_path: str, detail_path: str,
             mart_path: str, mode: str = "errorifexists") -> DataFrame:
    """Join staging to scores, export the detail CSV and the mart CSV; returns the mart as written.

    Scores are matched to staged rows on (topic, slice_key, tweet_id), the key ``scoring_job`` writes.
    """
    scores = files.read_scores(spark, scores_path)
    files.write_detail_csv(files.read_staging(spark, staging_path).join(scores, [*SLICE, "tweet_id"]), detail_path, mode)
    files.write_mart_csv(read_mart(spark, parts_path), mart_path, mode)
    return files.read_mart_csv(spark, mart_path)


def end_to_end(spark: SparkSession, responses: DataFrame, lexicon: DataFrame, root: str) -> DataFrame:
    """Responses to staging, lexicon scores and the 15-minute mart, through files under ``root``.

    Running it again with the same responses changes nothing but adds a new pair of exports;
    with other slices it adds those. The mart always covers all staged slices.
    """
    exports = f"{root}/exports-{uuid.uuid4().hex[:12]}"
    _process(spark, responses, LexiconScorer(lexicon), root)
    return mart_job(spark, f"{root}/staging", f"{root}/scores", f"{root}/parts", f"{exports}/detail_csv", f"{exports}/mart_csv")


def _process(spark: SparkSession, responses: DataFrame, scorer, root: str) -> int:
    """Staging, quarantine, stream, scores and parts of the slices of ``responses``; returns the number of the run."""
    ingest_job(spark, responses, f"{root}/staging", f"{root}/quarantine", f"{root}/stream")
    slices = written(R.successful_attempts(responses).select(*SLICE).distinct())
    return scoring_job(spark, f"{root}/staging", scorer, f"{root}/scores", slices, f"{root}/parts")


def refresh(spark: SparkSession, responses: DataFrame, fetched: DataFrame, scorer, root: str, table: str) -> DataFrame:
    """Process the slices of newly ``fetched`` attempts again, and report every mart window that changed.

    ``responses`` holds all attempts so far, the new ones included, and ``root`` what earlier runs
    of ``end_to_end`` or of this job left. Staging rows, scores and stream records of those slices are replaced,
    then their windows in the mart table ``table``, which is first filled from the earlier runs if it is new.
    Repeating a run changes nothing and reports nothing.
    """
    slices = written(fetched.select(*SLICE).distinct())
    before = time.time_ns()
    run = _process(spark, responses.join(slices, SLICE, "left_semi"), scorer, root)
    windows = written(_touched_windows(spark, f"{root}/parts", slices, before))
    old, new = (written(read_mart(spark, f"{root}/parts", until, windows)) for until in (before, run))
    if not spark.catalog.tableExists(table):
        warehouse.define_table(spark, table, MART_TABLE, f"{root}/{table}/v-initial")
        warehouse.append_mart(read_mart(spark, f"{root}/parts", before), table)
    warehouse.replace_windows(spark, table, new, windows, root)
    return mart_changes(old, new)


def _touched_windows(spark: SparkSession, parts_path: str, slices: DataFrame, before: int) -> DataFrame:
    """Windows to which some slices add something now, or added something before."""
    both = _parts(spark, parts_path).union(_parts(spark, parts_path, before))
    return both.join(slices, SLICE, "left_semi").select("window_time").distinct()


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Windows that only one of two marts has (``new`` or ``gone``) or whose values differ (``changed``),
    with the earlier volume and the later values."""
    old = before.select("window_time", F.struct(*MART_COLUMNS).alias("old"))
    both = after.select("window_time", F.struct(*MART_COLUMNS).alias("new")).join(old, "window_time", "full_outer")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "window_time", change.alias("change"), F.col("old.count_tweets").alias("count_before"), *(f"new.{c}" for c in MART_COLUMNS[1:]))


def topic_mart(responses: DataFrame, lexicon: DataFrame, seconds: int = 900) -> DataFrame:
    """The mart per search topic, straight from responses with the lexicon scorer."""
    staging = written(R.ingest_responses(responses))
    scored = LexiconScorer(lexicon).score(staging.select("topic", "created_at", "text"))
    m = M.rollup(M.timed(scored, seconds), ["topic", "window_time"])
    return m.select("topic", *MART_COLUMNS)



# DuckDB reference SQL over views named like the input tables: the ingest result scored
# with the lexicon and rolled up per 15-minute window (and per topic).
_SCORED_STAGING_SQL = ("WITH staging AS (" + R.INGEST_RESPONSES_SQL + ")," + S.LEXICON_SQL + """,
h AS (SELECT topic, created_at, """ + S.HITS_SQL.format(t="text") + """ FROM staging, sets),
w AS (SELECT *, """ + S.WEIGHTS_SQL + """ FROM h),
detail AS (SELECT topic, created_at, """ + S.SCORES_SQL + """ FROM w),
parsed AS (""" + M.TIMED_DETAIL_SQL.format(seconds=900).split("parsed AS (", 1)[1])

END_TO_END_SQL = (_SCORED_STAGING_SQL + "\nSELECT window_time," + M.MEASURES_SQL
                  + "\nFROM timed GROUP BY window_time")

TOPIC_MART_SQL = (_SCORED_STAGING_SQL + "\nSELECT topic, window_time," + M.MEASURES_SQL
                  + "\nFROM timed GROUP BY topic, window_time")

# The windows that differ between the mart of the first attempts of all pages and that of all attempts.
MART_REFRESH_SQL = """
WITH before AS (WITH search_responses AS (
  SELECT * FROM main.search_responses QUALIFY row_number() OVER (
    PARTITION BY topic, slice_key, cursor ORDER BY fetched_at, request_id) = 1)
  SELECT * FROM (""" + END_TO_END_SQL + """)),
after AS (""" + END_TO_END_SQL + """)
SELECT window_time, CASE WHEN b.count_tweets IS NULL THEN 'new' WHEN a.count_tweets IS NULL THEN 'gone' ELSE 'changed' END AS change,
       b.count_tweets AS count_before, a.* EXCLUDE (window_time)
FROM before b FULL JOIN after a USING (window_time)
WHERE b IS DISTINCT FROM a"""
