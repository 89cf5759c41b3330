"""Calibrate classifier confidence scores to match observed accuracy."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, signum, when

from session_signals.functions.labels import score_or_null
from session_signals.schemas import DOUBLE, LONG, schema
from session_signals.sources.lookups import create_local_df
from session_signals.sources.scratch import materialize

_HIT_RATES_SCHEMA = schema(confidence=DOUBLE, hit_rate=DOUBLE, verdicts=LONG)
_IDENTITY_POINTS = [(0.0, 0.0, 1), (1.0, 1.0, 1)]


def fit_calibration(
    scores: DataFrame, gold_labels: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic regression from confidence to the rate of agreement with human labels.

    Trains on non-zero scores only. Falls back to the identity mapping if none has a gold label.
    """
    score = score_or_null()
    predicted_label = when(score > 0, "positive").otherwise("negative")
    hit_rates = materialize(
        scores.where(score != 0)
        .join(gold_labels.where(col("gold_label").isNotNull()), "raw_id")
        .groupBy(F.abs(score).alias("confidence"))
        .agg(
            avg((col("gold_label") == predicted_label).cast("double")).alias(
                "hit_rate"
            ),
            count("*").alias("verdicts"),
        )
    )
    if hit_rates.isEmpty():
        hit_rates = create_local_df(
            scores.sparkSession, _IDENTITY_POINTS, _HIT_RATES_SCHEMA
        )
    regression = IsotonicRegression(
        featuresCol="confidence", labelCol="hit_rate", weightCol="verdicts"
    )
    return regression.fit(hit_rates)


def calibrate_scores(
    scores: DataFrame, calibration_model: IsotonicRegressionModel
) -> DataFrame:
    """Calibrate each score's magnitude, preserving its sign. Null and NaN scores yield null."""
    score = score_or_null()
    confidence = coalesce(F.abs(score), lit(0.0)).alias("confidence")
    confidences = scores.select("raw_id", signum(score).alias("sign"), confidence)
    return calibration_model.transform(confidences).select(
        "raw_id", (col("sign") * col("prediction")).alias("calibrated_score")
    )
