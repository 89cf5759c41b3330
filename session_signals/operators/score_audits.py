"""Validate the score table against its own labels, the raw table and human annotations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    log,
    signum,
    struct,
    try_divide,
    when,
    zip_with,
)

from session_signals.functions.labels import (
    SENTIMENT_CLASSES,
    label_class,
    label_sign,
    score_or_null,
)
from session_signals.functions.times import utc_year
from session_signals.operators.normalization import drop_null_event_times
from session_signals.operators.relevance import KeywordGate

_DENORMALIZED_COLUMNS = ("event_time_utc", "source", "subset")


def label_sign_audit(scores: DataFrame) -> DataFrame:
    """Report the expected sign, missing scores and sign mismatches per subset and raw label."""
    expected_sign = label_sign("sentiment_label")
    score = score_or_null()
    return scores.groupBy("subset", "sentiment_label").agg(
        expected_sign.alias("label_sign"),
        count("*").alias("row_count"),
        count_if(score.isNull()).alias("missing_count"),
        count_if(signum(score) != expected_sign).alias("mismatch_count"),
    )


def classifier_accuracy(scores: DataFrame, annotations: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 of the stored labels per subset and class."""

    def build_class_counts(label: str) -> Column:
        is_gold = col("gold_label") == label
        is_predicted = col("predicted") == label
        return struct(
            lit(label).alias("label"),
            count_if(is_gold).alias("gold_count"),
            count_if(is_predicted).alias("predicted_count"),
            count_if(is_gold & is_predicted).alias("correct_count"),
        )

    correct = col("correct_count")
    gold = col("gold_count")
    predicted = col("predicted_count")
    return (
        scores.select(
            "raw_id", "subset", label_class("sentiment_label").alias("predicted")
        )
        .join(annotations.where(col("gold_label").isNotNull()), "raw_id")
        .groupBy("subset")
        .agg(array(*map(build_class_counts, SENTIMENT_CLASSES)).alias("classes"))
        .select("subset", inline("classes"))
        .withColumns(
            {
                "label_precision": try_divide(correct, predicted),
                "label_recall": try_divide(correct, gold),
                "f1": try_divide(2 * correct, gold + predicted),
            }
        )
    )


def score_drift(scores: DataFrame, bins_per_sign: int = 5) -> DataFrame:
    """Measure year-over-year drift in the score distribution per subset and UTC year.

    ``stability_index`` is the population stability index (PSI) over equal-width confidence bins for
    each sign and one bin for zero, smoothed by adding 0.5 to each count. A value above about 0.25
    indicates a change in the input data or model behavior. It is null if the previous year has no
    scores.
    """
    score = score_or_null()
    score_bin = signum(score) * ceil(F.abs(score) * bins_per_sign)
    bins = range(-bins_per_sign, bins_per_sign + 1)
    shares = [
        (count_if(col("bin") == n) + 0.5) / (count("*") + len(bins) / 2) for n in bins
    ]
    prev_year_window = (
        Window.partitionBy("subset").orderBy("event_year").rangeBetween(-1, -1)
    )
    psi_terms = zip_with(
        "shares", "earlier", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
    return (
        drop_null_event_times(scores)
        .where(score.isNotNull())
        .withColumn("bin", score_bin)
        .groupBy("subset", utc_year("event_time_utc").alias("event_year"))
        .agg(count("*").alias("score_count"), array(*shares).alias("shares"))
        .withColumn("earlier", first("shares").over(prev_year_window))
        .select("subset", "event_year", "score_count", psi.alias("stability_index"))
    )


def check_score_integrity(
    raw: DataFrame, scores: DataFrame, keyword_filter: KeywordGate
) -> DataFrame:
    """Return one row per ``raw_id`` in either table with its score, if any, and integrity status.

    ``problem`` is the first match among orphan, stale, irrelevant and no_score. It is null for a
    valid score and for an article without a score row (``has_score`` is false).
    """
    articles = raw.select(
        "raw_id",
        struct(*_DENORMALIZED_COLUMNS).alias("article"),
        keyword_filter.passes().alias("is_relevant"),
    )
    problem = (
        when(col("article").isNull(), "orphan")
        .when(col("article") != struct(*_DENORMALIZED_COLUMNS), "stale")
        .when(~col("is_relevant"), "irrelevant")
        .when(score_or_null().isNull(), "no_score")
    )
    return (
        scores.withColumn("has_score", lit(True))
        .join(articles, "raw_id", "full")
        .withColumn("problem", when(col("has_score"), problem))
        .fillna(False, ["has_score", "is_relevant"])
        .drop("article")
    )


def find_invalid_scores(
    raw: DataFrame, scores: DataFrame, keyword_filter: KeywordGate
) -> DataFrame:
    """Return scores that fail the integrity check, e.g. after a reload or keyword filter change."""
    integrity_df = check_score_integrity(raw, scores, keyword_filter)
    return integrity_df.where(col("problem").isNotNull()).select(
        "raw_id", "source", "subset", "problem"
    )
