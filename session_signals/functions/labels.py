"""Convert classifier labels and confidences to signed sentiment scores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl, when

SENTIMENT_CLASSES = ("positive", "negative", "neutral")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _map_sentiment_label(
    label: Column | str, positive: object, negative: object, default: object
) -> Column:
    """Map a label to a value by case-insensitive substring match, as label names vary by model."""
    label_col = _to_column(label)
    return (
        when(label_col.rlike("(?i)pos"), positive)
        .when(label_col.rlike("(?i)neg"), negative)
        .otherwise(default)
    )


def label_class(label: Column | str) -> Column:
    """Normalize a label to positive, negative or neutral. Null and unknown labels are neutral."""
    return _map_sentiment_label(label, *SENTIMENT_CLASSES)


def label_sign(label: str) -> Column:
    """Return 1 for a positive label, -1 for a negative label, and 0 otherwise."""
    return _map_sentiment_label(label, 1, -1, 0)


def signed_score(label: Column | str, confidence: Column | str) -> Column:
    """Return the confidence for a positive label, its negation for a negative label, else 0."""
    return _map_sentiment_label(
        label, _to_column(confidence), -_to_column(confidence), 0.0
    )


def score_or_null() -> Column:
    """Return ``sentiment_score`` with NaN replaced by null, so that aggregates skip it."""
    return nanvl("sentiment_score", lit(None))
