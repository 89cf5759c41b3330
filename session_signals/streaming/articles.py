"""Streaming ingestion and scoring of articles with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from session_signals.config import (
    DEFAULT_CLEANING_CONFIG,
    STUDY_WINDOW,
    Cleaning,
    StudyWindow,
)
from session_signals.models.catalog import Model
from session_signals.operators.relevance import KeywordGate
from session_signals.operators.scoring import ARTICLE_COLUMNS
from session_signals.plans.ingest import append_files
from session_signals.plans.scoring import score_backlog, score_store
from session_signals.sources.feeds import list_batch_files
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.store import NewsStore
from session_signals.streaming.runner import start_stream


def ingest_stream(
    feed_df: DataFrame,
    store: NewsStore,
    window: StudyWindow = STUDY_WINDOW,
    cleaning_config: Cleaning = DEFAULT_CLEANING_CONFIG,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that ingests the output of ``stream_feeds`` into the raw table.

    Ingestion is idempotent: the table tracks which files it contains, so replayed batches and
    files already ingested by another job are skipped.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_files(store, list_batch_files(batch_df), window, cleaning_config)

    return start_stream("ingest", feed_df, store.raw, process_batch, interval)


def score_store_stream(
    store: NewsStore,
    keyword_filter: KeywordGate,
    model: Model,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores new articles after each raw table commit, from any writer.

    The stream reads the commit log rather than the data files, so it never sees incomplete writes
    or replaced rows.
    """

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        score_store(store, keyword_filter, model)

    return start_stream(
        "store", store.raw.stream_commits(), store.scores, process_batch, interval
    )


def score_stream(
    articles_df: DataFrame,
    scores_table: ParquetTable,
    keyword_filter: KeywordGate,
    model: Model,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores any article stream into a table, tolerating duplicate IDs."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        score_backlog(
            batch_df, scores_table, keyword_filter, model, ids_may_repeat=True
        )

    return start_stream(
        "articles",
        articles_df.select(*ARTICLE_COLUMNS),
        scores_table,
        process_batch,
        interval,
    )
