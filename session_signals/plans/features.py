"""Jobs that publish features and coverage, and the end-to-end feeds-to-features pipeline."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from session_signals import schemas
from session_signals.config import (
    DEFAULT_CLEANING_CONFIG,
    STUDY_WINDOW,
    Cleaning,
    StudyWindow,
)
from session_signals.functions.calendar import TradingCalendar
from session_signals.models.catalog import Model
from session_signals.operators.coverage import daily_counts, stack_weekly_counts
from session_signals.operators.features import daily_features
from session_signals.operators.normalization import drop_null_event_times
from session_signals.operators.relevance import KeywordGate
from session_signals.plans.ingest import load_feeds
from session_signals.plans.scoring import score_store
from session_signals.sources.exports import export_csv
from session_signals.sources.feeds import Feeds
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.store import NewsStore

log = logging.getLogger(__name__)

REVISED_FEATURES_SCHEMA = schemas.schema(
    schemas.FEATURES, previous_count=schemas.LONG, previous_mean=schemas.DOUBLE
)


def export_features(
    scores_df: DataFrame,
    calendar: TradingCalendar,
    csv_path: str,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Overwrite the CSV file with the daily features in session order, and return its rows."""
    if drop_null_event_times(scores_df).isEmpty():
        raise ValueError("no score has an event time; load and score articles first")
    exported_df = export_csv(
        daily_features(scores_df, calendar, window), csv_path, "session"
    )
    log.info("wrote %d sessions to %s", exported_df.count(), csv_path)
    return exported_df


def export_coverage(
    raw_df: DataFrame, keyword_filter: KeywordGate, csv_path: str
) -> DataFrame:
    """Overwrite the CSV file with the stacked weekly counts of relevant articles."""
    stacked_df = stack_weekly_counts(
        daily_counts(raw_df.where(keyword_filter.passes()))
    )
    return export_csv(stacked_df, csv_path, "week_end", "bottom", "top", "subset")


def upsert_features(features_df: DataFrame, target_table: ParquetTable) -> None:
    """Upsert features by session into a table with ``REVISED_FEATURES_SCHEMA``.

    ``previous_count`` and ``previous_mean`` preserve the values from the table's initial load.
    They are null for sessions that were added later.
    """
    if target_table.commits():
        initial_df = target_table.read().select(
            "session", "previous_count", "previous_mean"
        )
        target_table.upsert(
            features_df.join(initial_df, "session", "left"), ["session"]
        )
    else:
        initial_cols = {
            "previous_count": col("news_count"),
            "previous_mean": col("sent_mean"),
        }
        target_table.append(features_df.withColumns(initial_cols))


def run_all_stages(
    store: NewsStore,
    feeds: Feeds,
    keyword_filter: KeywordGate,
    model: Model,
    calendar: TradingCalendar,
    append: bool = False,
    window: StudyWindow = STUDY_WINDOW,
    cleaning: Cleaning = DEFAULT_CLEANING_CONFIG,
) -> DataFrame:
    """Load, score and export. Stages share only persisted tables, so each can run independently."""
    load_feeds(store, feeds, append, window, cleaning)
    score_store(store, keyword_filter, model)
    return export_features(store.scores.read(), calendar, store.features_csv, window)
