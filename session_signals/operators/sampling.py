"""Estimate the sentiment of the scoring backlog from a random sample."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit, row_number, xxhash64

from session_signals.functions.labels import label_class
from session_signals.operators.relevance import KeywordGate
from session_signals.operators.scoring import Classifier, classify, scoring_status
from session_signals.operators.skew import broadcast_if_small, join_lookup
from session_signals.sources.scratch import materialize

_UNDERSAMPLE_PROBABILITY = 1e-15


def sample_ids(
    df: DataFrame, subset_counts: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` ids uniformly from each subset, or all of them if it has fewer.

    ``subset_counts`` holds each subset's ``count``. Ids are hashed to a pseudo-random key and the
    smallest keys are selected, so the sample is deterministic. Keys too large to be selected are
    filtered out before the sort, using the bound in Meng, "Scalable Simple Random Sampling and
    Stratified Sampling" (2013).
    """
    margin = -math.log(_UNDERSAMPLE_PROBABILITY)
    oversample_size = (
        sample_size + margin + math.sqrt(margin**2 + 2 * margin * sample_size)
    )
    thresholds = subset_counts.withColumn(
        "highest_draw", oversample_size / col("count")
    )
    random_key = xxhash64("raw_id", lit(seed)) / 2.0**64 + 0.5
    rank_window = Window.partitionBy("subset").orderBy(random_key, "raw_id")
    return (
        join_lookup(df, thresholds, "subset", weight="count")
        .where(random_key <= col("highest_draw"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= sample_size)
        .select("raw_id")
    )


def estimate_backlog_sentiment(
    raw: DataFrame,
    scores: DataFrame,
    keyword_filter: KeywordGate,
    classifier: Classifier,
    sample_size: int = 3_000,
    seed: int = 0,
) -> DataFrame:
    """Count each subset's backlog exactly and estimate its sentiment by classifying a sample."""
    backlog = materialize(
        scoring_status(raw, scores, keyword_filter)
        .where("is_waiting")
        .select("raw_id", "subset")
    )
    subset_counts = backlog.groupBy("subset").count()
    sampled_ids = materialize(sample_ids(backlog, subset_counts, sample_size, seed))
    sample = raw.join(broadcast_if_small(sampled_ids), "raw_id", "left_semi").select(
        "subset", "text"
    )

    sentiment = label_class("sentiment_label")
    estimates = (
        classify(sample, classifier)
        .groupBy("subset")
        .agg(
            count("*").alias("sample_count"),
            avg((sentiment == "positive").cast("double")).alias("positive_share"),
            avg((sentiment == "negative").cast("double")).alias("negative_share"),
            avg("sentiment_score").alias("score_mean"),
        )
    )
    return subset_counts.withColumnRenamed("count", "backlog_count").join(
        estimates, "subset"
    )
