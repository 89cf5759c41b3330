"""Lightweight text classifiers, trained and evaluated on a time-based holdout split."""

import logging
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
)

from session_signals.functions.labels import SENTIMENT_CLASSES, label_class
from session_signals.operators.relevance import KeywordGate, evaluate_filter_rules
from session_signals.operators.skew import join_by_id
from session_signals.sources.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_START = datetime(2023, 1, 1, tzinfo=UTC)
MAX_ITERATIONS = 20

_NUM_HASH_FEATURES = 2**16
_L2_PENALTY = 0.002


def fit_text_model(
    examples: DataFrame,
    class_count: int,
    model_path: str,
    max_iterations: int = MAX_ITERATIONS,
) -> bool:
    """Fit and save a bag-of-words logistic regression that predicts ``label`` from ``text``.

    Labels are zero-based. Feature hashing avoids collecting a vocabulary. Features are not
    standardized, so regularization shrinks rare words the most. One empty text per class is added
    as add-one smoothing, which keeps the fit well defined when a class has no examples.

    Logs and returns whether the fit converged within ``max_iterations``.
    """
    feature_stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
    ]
    smoothing_rows = examples.sparkSession.range(class_count, numPartitions=1).toDF(
        "label"
    )
    smoothed = examples.unionByName(smoothing_rows, allowMissingColumns=True).fillna(
        {"text": ""}
    )
    vectors = materialize(
        PipelineModel(feature_stages).transform(smoothed).select("features", "label")
    )
    regression = LogisticRegression(
        regParam=_L2_PENALTY, maxIter=max_iterations, standardization=False
    )
    model = regression.fit(vectors)
    PipelineModel([*feature_stages, model]).save(model_path)
    iterations = model.summary.totalIterations
    status = (
        "converged" if iterations < max_iterations else "stopped without converging"
    )
    log.info("the text model %s after %d iterations", status, iterations)
    return iterations < max_iterations


def with_probabilities(articles: DataFrame, model_path: str) -> DataFrame:
    """Add a ``probabilities`` array, one entry per class, using a model saved by ``fit_text_model``."""
    predictions = PipelineModel.load(model_path).transform(
        articles.fillna({"text": ""})
    )
    probabilities = vector_to_array("probability").alias("probabilities")
    return predictions.select(*articles.columns, probabilities)


def _join_texts_with_labels(raw: DataFrame, labels: DataFrame) -> DataFrame:
    return join_by_id(raw.select("raw_id", "text"), materialize(labels)).drop("raw_id")


def distil_classifier(
    raw: DataFrame,
    scores: DataFrame,
    model_path: str,
    holdout_start: datetime = HOLDOUT_START,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train and save a student model on stored labels before the holdout, then label the holdout."""
    teacher_labels = scores.select(
        "raw_id", label_class("sentiment_label").alias("teacher_label")
    )
    is_train = col("event_time_utc") < holdout_start
    classes = lit(list(SENTIMENT_CLASSES))
    label = (array_position(classes, col("teacher_label")) - 1).alias("label")
    examples = _join_texts_with_labels(
        raw.where(is_train), teacher_labels.select("raw_id", label)
    )
    fit_text_model(examples, len(SENTIMENT_CLASSES), model_path, max_iterations)

    confidence = array_max("probabilities")
    predicted_label = element_at(
        classes, array_position("probabilities", confidence).cast("int")
    )
    predictions = materialize(
        with_probabilities(raw.where(~is_train), model_path)
        .select(
            "raw_id",
            predicted_label.alias("predicted_label"),
            confidence.alias("confidence"),
        )
        .join(teacher_labels, "raw_id", "left")
        .select("raw_id", "teacher_label", "predicted_label", "confidence")
    )
    matches_teacher = (col("predicted_label") == col("teacher_label")).cast("double")
    compared_count, agreement_rate = predictions.agg(
        count(matches_teacher), avg(matches_teacher)
    ).first()
    log.info(
        "agreement with the stored labels of %d later articles: %s",
        compared_count,
        agreement_rate,
    )
    return predictions


def learn_relevance_gate(
    raw: DataFrame,
    gold_labels: DataFrame,
    keyword_filter: KeywordGate,
    model_path: str,
    holdout_start: datetime = HOLDOUT_START,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Learn ``is_finance`` from earlier verdicts, and sort the gated subset's later articles."""
    gold_labels = gold_labels.select("raw_id", "is_finance").dropna()
    is_train = col("event_time_utc") < holdout_start
    label = col("is_finance").cast("long").alias("label")
    examples = _join_texts_with_labels(
        raw.where(is_train), gold_labels.select("raw_id", label)
    )
    fit_text_model(examples, 2, model_path, max_iterations)

    probability = col("probabilities")[1]
    decisions = materialize(
        with_probabilities(raw.where(~is_train & keyword_filter.applies()), model_path)
        .select(
            "raw_id",
            probability.alias("finance_probability"),
            (probability >= 0.5).alias("learned_keep"),
            keyword_filter.has_keyword().alias("keyword_keep"),
        )
        .join(gold_labels, "raw_id", "left")
    )
    metrics = evaluate_filter_rules(decisions, "learned_keep", "keyword_keep")
    for row in metrics.select("rule", "gate_precision", "gate_recall").collect():
        log.info("%s on later articles: precision %s, recall %s", *row)
    return decisions
