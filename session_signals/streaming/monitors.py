"""Streaming counts and means, held in Spark state. Each micro-batch upserts its changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp
from pyspark.sql.streaming import StreamingQuery

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.functions.labels import score_or_null
from session_signals.functions.times import utc_date
from session_signals.operators.ingest import select_accepted_articles, with_event_times
from session_signals.operators.normalization import drop_null_event_times
from session_signals.operators.relevance import KeywordGate
from session_signals.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from session_signals.sources.parquet_table import ParquetTable
from session_signals.streaming.runner import start_stream

LIVE_COVERAGE = schema(
    day=DATE, subset=STRING, accepted_count=LONG, relevant_count=LONG
)
LIVE_BASELINES = schema(
    source=STRING,
    score_count=LONG,
    score_mean=DOUBLE,
    score_std=DOUBLE,
    latest_time=TIMESTAMP,
)
LIVE_MOOD = schema(
    window_start=TIMESTAMP, subset=STRING, news_count=LONG, score_mean=DOUBLE
)


def _start_upsert_stream(
    aggregates_df: DataFrame,
    table: ParquetTable,
    keys: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, keys)

    return start_stream(
        "monitor", aggregates_df, table, upsert_batch, interval, "update"
    )


def coverage_stream(
    feeds_df: DataFrame,
    table: ParquetTable,
    keyword_filter: KeywordGate,
    window: StudyWindow = STUDY_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``LIVE_COVERAGE``: accepted and relevant feed row counts per UTC day and subset."""
    counts_df = (
        select_accepted_articles(with_event_times(feeds_df, window))
        .withColumn("is_relevant", keyword_filter.passes())
        .groupBy(utc_date("event_time_utc").alias("day"), "subset")
        .agg(
            count("*").alias("accepted_count"),
            count_if("is_relevant").alias("relevant_count"),
        )
    )
    return _start_upsert_stream(counts_df, table, ["day", "subset"], interval)


def baseline_stream(
    scores: DataFrame, table: ParquetTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_BASELINES``: count, mean and standard deviation of valid scores by source."""
    baselines_df = (
        drop_null_event_times(scores)
        .where(score_or_null().isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("score_count"),
            avg("sentiment_score").alias("score_mean"),
            stddev_samp("sentiment_score").alias("score_std"),
            F.max("event_time_utc").alias("latest_time"),
        )
    )
    return _start_upsert_stream(baselines_df, table, ["source"], interval)


def mood_stream(
    scores: DataFrame,
    table: ParquetTable,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``LIVE_MOOD``: mean score per subset over sliding event-time windows.

    Partition the table by the year of ``window_start`` so a batch rewrites only the affected years.
    """
    sentiment_df = (
        drop_null_event_times(scores)
        .groupBy(F.window("event_time_utc", window_duration, slide_duration), "subset")
        .agg(count("*").alias("news_count"), avg(score_or_null()).alias("score_mean"))
        .select(
            col("window.start").alias("window_start"),
            "subset",
            "news_count",
            "score_mean",
        )
    )
    return _start_upsert_stream(
        sentiment_df, table, ["window_start", "subset"], interval
    )
