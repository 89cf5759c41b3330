"""Burst detection: runs of articles that one publisher sends in quick succession."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, unix_micros, when

from session_signals.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema

_SPAN_SCHEMA = schema(
    source=STRING, first_time=TIMESTAMP, last_time=TIMESTAMP, news_count=LONG
)
RUNS_SCHEMA = schema(_SPAN_SCHEMA, score_count=LONG, score_sum=DOUBLE)
BURSTS_SCHEMA = schema(_SPAN_SCHEMA, score_mean=DOUBLE)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def merge_runs(runs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each source's runs that overlap or are at most ``max_gap`` apart."""
    source_window = Window.partitionBy("source").orderBy(unix_micros("first_time"))
    preceding_window = source_window.rangeBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.max(unix_micros("last_time")).over(preceding_window)
    is_run_start = prev_max_end.isNull() | (
        unix_micros("first_time") - prev_max_end > to_microseconds(max_gap)
    )
    return (
        runs.withColumn("opening", when(is_run_start, col("first_time")))
        .withColumn("opening", F.max("opening").over(source_window))
        .groupBy("source", "opening")
        .agg(
            F.max("last_time").alias("last_time"),
            *[
                F.sum(name).alias(name)
                for name in ("news_count", "score_count", "score_sum")
            ],
        )
        .withColumnRenamed("opening", "first_time")
    )


def filter_bursts(runs: DataFrame, min_articles: int) -> DataFrame:
    """Return the merged runs with at least ``min_articles`` articles, with their mean score."""
    return (
        runs.where(col("news_count") >= min_articles)
        .withColumn("score_mean", try_divide("score_sum", "score_count"))
        .select(*BURSTS_SCHEMA.names)
    )
