"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``staged_posts``, ``post_scores``, ``search_responses``, ``stream_records``,
``mart_history``, ``lexicon_terms``), reads what it needs with declared
schemas, and returns the result as a DataFrame. They are the entry points a
scheduler or a notebook calls; the operators they compose live in
``murmur.operators`` and ``murmur.streaming``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from murmur.operators import approx as A
from murmur.operators import influence as IN
from murmur.operators import learned as L
from murmur.operators import mart as M
from murmur.operators import mood as MD
from murmur.operators import networks as NW
from murmur.operators import quality as Q
from murmur.operators import reports as RP
from murmur.operators import responses as R
from murmur.operators import scoring as SC
from murmur.operators import selection as S
from murmur.operators import themes as TH
from murmur.session import fresh_path, use_utc, work_root, written
from murmur.plans import maintenance as MT
from murmur.plans import pipeline as PL
from murmur.sources import files
from murmur.sources import tables as T
from murmur.sources import warehouse as W
from murmur.streaming import consume as C
from murmur.streaming import live as LV
from murmur.streaming import payload as D
from murmur.streaming import publish as P

# Period and schedule the reports use unless a caller passes others.
SCHEDULE_START = "2026-05-04T00:00:00Z"
SCHEDULE_END = "2026-05-11T23:45:00Z"


def _posts_and_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return T.staged_posts(spark, data_dir), T.post_scores(spark, data_dir)


# --- the mart and its parts -------------------------------------------------------------------

def sentiment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-minute window: volume, mean scores and label shares of staged posts joined to scores."""
    return M.sentiment_mart(*_posts_and_scores(spark, data_dir))


def window_avg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.window_avg_scores(*_posts_and_scores(spark, data_dir))


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.window_count(*_posts_and_scores(spark, data_dir))


def window_label_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.window_label_pivot(*_posts_and_scores(spark, data_dir))


def window_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.window_label_share(*_posts_and_scores(spark, data_dir))


def hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sentiment_mart(*_posts_and_scores(spark, data_dir), seconds=3600)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_sentiment(*_posts_and_scores(spark, data_dir))


def keyword_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.keyword_mart(*_posts_and_scores(spark, data_dir), terms=("delay",))


def detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail rows as CSV with a header, and return the export as the warehouse reads it."""
    path = f"{fresh_path(spark, 'detail-export')}/detail_csv"
    files.write_detail_csv(M.detail_join(*_posts_and_scores(spark, data_dir)), path)
    return files.read_detail_csv(spark, path)


def unique_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return M.unique_scores(T.post_scores(spark, data_dir))


def detail_join_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.detail_join_unique(*_posts_and_scores(spark, data_dir))


# --- selection over staged posts --------------------------------------------------------------

def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.keyword_filter(T.staged_posts(spark, data_dir), ("heatwave",))


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.time_range_filter(T.staged_posts(spark, data_dir),
                               "2026-05-06T00:00:00Z", "2026-05-07T00:00:00Z")


def slice_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.slice_assign(T.staged_posts(spark, data_dir), SCHEDULE_START, SCHEDULE_END, 900)


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.late_posts(T.staged_posts(spark, data_dir))


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.time_bucket_rows(T.staged_posts(spark, data_dir), 900)


def parse_staging_time(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.parse_staging_rows(T.staged_posts(spark, data_dir))


# --- ingest from raw search responses ---------------------------------------------------------

def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.search_responses(spark, data_dir)


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_posts(_responses(spark, data_dir))


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_users(_responses(spark, data_dir))


def flatten_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_refs(_responses(spark, data_dir))


def author_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.author_join(_responses(spark, data_dir))


def author_join_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.author_join(_responses(spark, data_dir), positional=True)


def restore_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.restore_full_text(_responses(spark, data_dir), on_missing="own")


def first_reference_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.first_reference_ids(_responses(spark, data_dir))


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sanitized_texts(_responses(spark, data_dir))


def parse_iso_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parsed_iso_times(_responses(spark, data_dir))


def dedup_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dedup_by_reference(_responses(spark, data_dir))


def slice_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.slice_cap(_responses(spark, data_dir), n=100)


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingest_responses(_responses(spark, data_dir))


def ingest_responses_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingest_responses_compat(_responses(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingest_counts(R.ingest_responses(_responses(spark, data_dir)))


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.response_quarantine(_responses(spark, data_dir))


def topic_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.topic_window_volume(_responses(spark, data_dir))


# --- scoring ----------------------------------------------------------------------------------

def lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return SC.lexicon_scores(T.staged_posts(spark, data_dir), T.lexicon_terms(spark, data_dir))


def constant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return SC.constant_scores(T.staged_posts(spark, data_dir))


def argmax_label(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return SC.label_check(T.post_scores(spark, data_dir))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    staging, scores = _posts_and_scores(spark, data_dir)
    return SC.scorer_agreement(staging, scores, T.lexicon_terms(spark, data_dir))


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged posts scored by the newest trained model, plugged in as the scorer."""
    use_utc(spark)
    posts = T.staged_posts(spark, data_dir).select("tweet_id", "text")
    return SC.score_text(posts, L.LearnedScorer(_latest_model(spark, data_dir))).select(
        "tweet_id", "mixed", "negative", "neutral", "positive", "label")


# --- dashboard reports ------------------------------------------------------------------------

def range_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.range_label_share(*_posts_and_scores(spark, data_dir))


def range_avg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.range_avg_scores(*_posts_and_scores(spark, data_dir))


def range_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.range_total(sentiment_mart(spark, data_dir))


def volume_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.volume_timeline(sentiment_mart(spark, data_dir))


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.score_timeline(sentiment_mart(spark, data_dir))


def sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.sentiment_shift(sentiment_mart(spark, data_dir))


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.rolling_sentiment(*_posts_and_scores(spark, data_dir))


def empty_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.empty_windows(*_posts_and_scores(spark, data_dir))


def verified_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.verified_sentiment(*_posts_and_scores(spark, data_dir))


def location_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.location_sentiment(*_posts_and_scores(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.top_authors(*_posts_and_scores(spark, data_dir), k=20)


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean scores and label shares per UTC day and lower-cased hashtag."""
    return RP.hashtag_sentiment(*_posts_and_scores(spark, data_dir))


def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most mentioned accounts, by distinct staged posts, with their mean positive score."""
    return RP.top_mentions(*_posts_and_scores(spark, data_dir))


def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct authors and detail rows per author in each 15-minute window."""
    return RP.author_reach(*_posts_and_scores(spark, data_dir))


def top_referenced_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return RP.top_referenced_posts(T.staged_posts(spark, data_dir), k=20)


# --- checks and repairs -----------------------------------------------------------------------

def score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Q.score_conflicts(T.post_scores(spark, data_dir))


def unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unscored_posts(*_posts_and_scores(spark, data_dir))


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_scores(*_posts_and_scores(spark, data_dir))


def mart_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Q.mart_key_check(T.mart_history(spark, data_dir))


def _history_table(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """A fresh catalog table that holds the mart history as it is; its name and folder."""
    use_utc(spark)
    root = fresh_path(spark, "mart-table")
    name = f"mart_{root.rsplit('-', 1)[1]}"
    W.define_mart_table(spark, name, root)
    W.append_mart(T.mart_history(spark, data_dir), name)
    return name, root


def mart_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a table that holds the mart history, and return the table."""
    name, root = _history_table(spark, data_dir)
    W.repair_mart(spark, name, root)
    return spark.table(name)


def mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.mart_reconcile(sentiment_mart(spark, data_dir), T.mart_history(spark, data_dir))


def mart_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh mart into a table that holds the mart history, and return the table."""
    name, root = _history_table(spark, data_dir)
    W.upsert_mart(spark, sentiment_mart(spark, data_dir), name, root)
    return spark.table(name)


def mart_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart as CSV, load the export into a fresh typed mart table, and return the table."""
    use_utc(spark)
    root = fresh_path(spark, "mart-load")
    files.write_mart_csv(sentiment_mart(spark, data_dir), f"{root}/mart_csv")
    name = f"mart_{root.rsplit('-', 1)[1]}"
    W.load_mart(spark, files.read_mart_csv(spark, f"{root}/mart_csv"), name, root)
    return spark.table(name)


def flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice: how many staged posts reached the mart, and where the others were lost."""
    return Q.flow_audit(T.staged_posts(spark, data_dir), T.stream_records(spark, data_dir), _posts_and_scores(spark, data_dir)[1])


def _as_table(spark: SparkSession, rows: DataFrame, kind: str, root: str) -> str:
    """The name of a new catalog table under ``root`` that holds ``rows``."""
    name = f"{kind}_{root.rsplit('-', 1)[1]}"
    W.define_table(spark, name, rows.schema, f"{root}/{name}/v-initial")
    rows.write.mode("append").insertInto(name)
    return name


def removal_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the posts that the search service no longer returns from tables that hold the staged posts,
    their scores, the detail rows and the mart; returns the purged posts."""
    staging, scores = _posts_and_scores(spark, data_dir)
    root = fresh_path(spark, "removal-purge")
    removed = written(Q.removed_posts(_responses(spark, data_dir), staging, scores))
    detail = files.detail_table_rows(M.detail_join(staging, scores))
    tables = {kind: _as_table(spark, rows, kind, root) for kind, rows in (
        ("staging", staging), ("scores", scores), ("detail", detail), ("mart", Q.as_table_types(M.sentiment_mart(staging, scores))))}
    MT.purge_posts(spark, removed, **tables, root=root)
    return removed


def staging_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a table that holds the staged posts, and return the repaired rows."""
    use_utc(spark)
    root = fresh_path(spark, "staging-repair")
    return MT.repair_staging(spark, _as_table(spark, T.staged_posts(spark, data_dir), "staging", root), _responses(spark, data_dir), root)


# --- sketches and sampling --------------------------------------------------------------------

def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_authors(*_posts_and_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_score_quantiles(*_posts_and_scores(spark, data_dir))


def approx_top_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return A.approx_top_referenced(T.staged_posts(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.review_sample(*_posts_and_scores(spark, data_dir), k=5)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingest_resume(_responses(spark, data_dir), SCHEDULE_START, SCHEDULE_END, 900)


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that the search service announced and nobody requested."""
    return R.missing_pages(_responses(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by how far the conversation amplifies them."""
    return IN.author_influence(_responses(spark, data_dir))


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole conversations across slices and topics: their size, span and mood."""
    return NW.conversation_threads(_responses(spark, data_dir), T.lexicon_terms(spark, data_dir))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that repeatedly share the same posts at nearly the same time, with their networks."""
    use_utc(spark)
    return NW.coordinated_accounts(T.staged_posts(spark, data_dir))


def post_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people talk about: themes of the staged posts, with their volume and mood per day."""
    return TH.post_themes(*_posts_and_scores(spark, data_dir))


def mood_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved the mean positive score from one day to the next."""
    return MD.mood_drivers(*_posts_and_scores(spark, data_dir))


def cap_corrected_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and mood per topic, corrected for slices that the search service cut off."""
    return MD.cap_corrected_mood(_responses(spark, data_dir), T.lexicon_terms(spark, data_dir))


# --- the post stream --------------------------------------------------------------------------

def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged posts to a stream folder, and return the records."""
    use_utc(spark)
    records = written(P.publish_records(T.staged_posts(spark, data_dir)))
    P.write_records(records, f"{fresh_path(spark, 'stream-publish')}/records")
    return records


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return D.decode_payload(T.stream_records(spark, data_dir))


def _finish(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the landed record stream to its end and return the stored scores."""
    use_utc(spark)
    root = fresh_path(spark, "stream-score")
    _finish(C.stream_score(spark, T.table_pattern(data_dir, "stream_records"), T.lexicon_terms(spark, data_dir),
                           f"{root}/scores", f"{root}/checkpoint", f"{root}/quarantine"))
    return C.stored(spark, f"{root}/scores", C.SCORED)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = fresh_path(spark, "stream-fanout")
    queries = C.stream_fanout(spark, T.table_pattern(data_dir, "stream_records"),
                              T.lexicon_terms(spark, data_dir), root)
    _finish(queries.values())
    outs = [C.stored(spark, f"{root}/{name}/out", f"scorer STRING, {C.SCORED}") for name in queries]
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def stream_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = fresh_path(spark, "stream-quarantine")
    _finish([C.stream_record_quarantine(spark, T.table_pattern(data_dir, "stream_records"),
                                        f"{root}/out", f"{root}/checkpoint")])
    return C.stored(spark, f"{root}/out", "sequence_number STRING, reason STRING, n_entries INT")


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = fresh_path(spark, "stream-dedup")
    _finish([C.stream_dedup_records(spark, T.table_pattern(data_dir, "stream_records"),
                                    f"{root}/out", f"{root}/checkpoint")])
    return C.without_redeliveries(C.arrived_records(spark, f"{root}/out"), 3600)


def stream_arrival_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = fresh_path(spark, "stream-volume")
    _finish([C.stream_arrival_volume(spark, T.table_pattern(data_dir, "stream_records"),
                                     f"{root}/out", f"{root}/checkpoint")])
    return C.total_volumes(spark, f"{root}/out")


def live_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a mart up to date with the landed record stream, from its start to its end."""
    use_utc(spark)
    root = fresh_path(spark, "live-mart")
    _finish(LV.live_mart(spark, T.table_pattern(data_dir, "stream_records"), T.staged_posts(spark, data_dir),
                         T.lexicon_terms(spark, data_dir), root, f"{root}/checkpoint"))
    return LV.read_live_mart(spark, root)


def mood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed record stream to its end and return the warnings of unusually negative windows that stand."""
    use_utc(spark)
    root = fresh_path(spark, "mood-alerts")
    _finish(LV.live_mart(spark, T.table_pattern(data_dir, "stream_records"), T.staged_posts(spark, data_dir),
                         T.lexicon_terms(spark, data_dir), root, f"{root}/checkpoint", alerts=True))
    return LV.read_alerts(spark, root)


# --- whole flows --------------------------------------------------------------------------------

def topic_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return PL.topic_mart(_responses(spark, data_dir), T.lexicon_terms(spark, data_dir))


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, lexicon scoring and the mart as three jobs handing over through files."""
    use_utc(spark)
    return PL.end_to_end(spark, _responses(spark, data_dir), T.lexicon_terms(spark, data_dir),
                         fresh_path(spark, "end-to-end"))


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart windows that change when failed and refetched slices are processed again.

    The first attempt of every page makes the first run, all later attempts make the rerun.
    """
    responses, lexicon = _responses(spark, data_dir), T.lexicon_terms(spark, data_dir)
    root = fresh_path(spark, "mart-refresh")
    first = R.first_attempts(responses)
    PL.end_to_end(spark, first, lexicon, root)
    later = responses.join(first.select("request_id"), "request_id", "left_anti")
    return PL.refresh(spark, responses, later, SC.LexiconScorer(lexicon), root, f"mart_{root.rsplit('-', 1)[1]}")


def detail_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail CSV, load it into a fresh typed detail table, and return the table."""
    use_utc(spark)
    root = fresh_path(spark, "detail-load")
    files.write_detail_csv(M.detail_join(*_posts_and_scores(spark, data_dir)), f"{root}/detail_csv")
    name = f"detail_{root.rsplit('-', 1)[1]}"
    W.define_detail_table(spark, name, root)
    W.append_detail(spark, files.detail_table_rows(files.read_detail_csv(spark, f"{root}/detail_csv")), name)
    return spark.table(name)


# --- the learned scorer -------------------------------------------------------------------------

def _model_root(spark: SparkSession, data_dir: str) -> str:
    """Where models trained on the tables of ``data_dir`` are kept, one folder per training run."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/models/learned-scorer-{digest}"


def learned_scorer_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the service's labels, save the model for ``learned_scorer_apply``, report accuracy."""
    use_utc(spark)
    staging, scores = _posts_and_scores(spark, data_dir)
    examples = written(L.labelled_examples(staging, scores))
    model = L.train(examples)
    model.save(f"{_model_root(spark, data_dir)}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")
    return L.evaluate(model, examples)


def _latest_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    root = _model_root(spark, data_dir)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    if not runs:
        learned_scorer_train(spark, data_dir).collect()
        return _latest_model(spark, data_dir)
    return PipelineModel.load(f"{root}/{runs[-1]}")


def learned_scorer_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the staged posts the service never scored with the newest trained model."""
    use_utc(spark)
    return L.apply_model(_latest_model(spark, data_dir), *_posts_and_scores(spark, data_dir))
