"""A locally trained scorer that imitates the sentiment service's labels.

The service's labels on already scored posts are the training data, so posts it
never scored can be labelled without calling it. The model is a Spark ML
pipeline: tokens are the runs of ``a-z`` in the lower-cased text, hashed into a
fixed-width term-frequency vector (no vocabulary pass, so the feature space does
not grow with the data) and fed to a multinomial logistic regression, trained
with L-BFGS over the persisted training set. A null text reads as empty.
Featurization and training are distributed; the fitted pipeline is saved with
``PipelineModel.save`` and reloaded for scoring.

``LearnedScorer`` plugs the model into the common scorer interface: the four
scores are the class probabilities (two decimals, half-up) and the label is
the predicted class.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.mart import unique_scores
from murmur.schemas import SCORE_COLUMNS

# The four labels of the sentiment service; other labels (the dry run's DEBUG) are not learned.
SERVICE_LABELS = ("MIXED", "NEGATIVE", "NEUTRAL", "POSITIVE")

HASH_FEATURES = 1 << 16


def texts_by_id(staging: DataFrame) -> DataFrame:
    """One row per staged ``tweet_id`` with its smallest staged text."""
    return staging.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(F.min("text").alias("text"))


def labelled_examples(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """(tweet_id, text, label, is_test): staged posts whose unique score carries a service label.

    Posts whose id ends in ``0`` are held out for testing; the model never sees them.
    """
    labels = unique_scores(scores).where(F.col("label").isin(*SERVICE_LABELS)).select("tweet_id", "label")
    return (texts_by_id(staging).join(labels, "tweet_id")
            .withColumn("is_test", F.col("tweet_id").endswith("0")))


def sentiment_pipeline(reg_param: float = 0.02, max_iter: int = 30) -> Pipeline:
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[a-z]+", gaps=False,
                            toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=HASH_FEATURES)
    index = StringIndexer(inputCol="label", outputCol="_label_index", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label_index", family="multinomial",
                            regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
                            predictionCol="_prediction", probabilityCol="_probability",
                            rawPredictionCol="_raw")
    return Pipeline(stages=[tokens, tf, index, lr])


def train(examples: DataFrame, reg_param: float = 0.02, max_iter: int = 30) -> PipelineModel:
    """Fit the pipeline on the training examples (``is_test`` false) only.

    The training set is persisted (memory, then disk) for the optimizer's passes.
    """
    train_rows = (examples.where(~F.col("is_test")).select(_model_text("text"), "label")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return sentiment_pipeline(reg_param, max_iter).fit(train_rows)
    finally:
        train_rows.unpersist()


def _model_text(text_col: str):
    return F.coalesce(F.col(text_col), F.lit("")).alias("_text")


def _labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[2].labels)


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``predicted`` (label) and ``confidence`` (its probability), dropping model columns."""
    labels = _labels_of(model)
    out = model.transform(df.withColumn("_text", _model_text(text_col)))
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted", labels=labels)
    out = to_label.transform(out)
    probs = vector_to_array("_probability")
    out = out.withColumn("confidence", F.array_max(probs)).withColumn("_probs", probs)
    return out.drop("_text", "_tokens", "_features", "_raw", "_prediction", "_probability", "_label_index")


def evaluate(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """One row: n_train, n_test, held-out accuracy and the majority-label baseline.

    The baseline is the share of test examples carrying the most frequent training
    label (ties to the smallest label). Only the test rows are run through the model;
    per-label counts are partial aggregates, so the report is two small aggregations.
    """
    cols = ["label", "is_test", "predicted"]
    tested = predict(model, examples.where(F.col("is_test"))).select(*cols)
    rows = examples.where(~F.col("is_test")).withColumn("predicted", F.lit(None).cast("string")).select(*cols)
    per_label = rows.unionByName(tested).groupBy("label").agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
        F.count_if(F.col("is_test") & (F.col("predicted") == F.col("label"))).alias("n_right"))
    totals = per_label.agg(
        F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"), F.sum("n_right").alias("n_right"),
        F.min_by("n_test", F.struct(-F.col("n_train"), F.col("label"))).alias("n_major"))
    share = lambda k: F.when(F.col("n_test") > 0, F.col(k) / F.col("n_test")).otherwise(F.lit(0.0))
    return totals.select(F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                         F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                         share("n_right").cast("double").alias("accuracy"),
                         share("n_major").cast("double").alias("baseline_accuracy"))


def unscored_texts(staging: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct staged ids with no score row at all, each with its smallest staged text."""
    return texts_by_id(staging).join(scores.select("tweet_id"), "tweet_id", "left_anti")


def apply_model(model: PipelineModel, staging: DataFrame, scores: DataFrame) -> DataFrame:
    """(tweet_id, label, confidence) for every staged post the service never scored."""
    out = predict(model, unscored_texts(staging, scores))
    return out.select("tweet_id", F.col("predicted").alias("label"), "confidence")


class LearnedScorer:
    """The trained model as a pluggable scorer: class probabilities as the four scores."""

    name = "learned"

    def __init__(self, model: PipelineModel):
        self.model = model
        self.labels = _labels_of(model)

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        out = predict(self.model, df, text_col)
        by_label = {label.lower(): F.col("_probs")[i] for i, label in enumerate(self.labels)}
        cols = {c: F.round(by_label[c], 2) if c in by_label else F.lit(0.0) for c in SCORE_COLUMNS}
        return out.withColumns({**cols, "label": F.col("predicted")}).drop("_probs", "predicted", "confidence")
