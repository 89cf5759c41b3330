"""End-to-end pipeline runs and maintenance jobs for a populated store."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from session_signals import schemas
from session_signals.config import Cleaning, StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.operators.features import daily_features
from session_signals.operators.score_audits import find_invalid_scores
from session_signals.plans import maintenance
from session_signals.plans.features import (
    REVISED_FEATURES_SCHEMA,
    upsert_features,
    run_all_stages,
)
from session_signals.plans.ingest import load_feeds
from session_signals.plans.scoring import score_store
from session_signals.queries.tables import Tables
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.scratch import new_scratch_path

REPUBLISHED_YEAR = 2020
INITIAL_PUBLISH_TIME = datetime(2025, 1, 1, tzinfo=UTC)

LONG_WINDOW = StudyWindow(date(2008, 1, 1), date(2026, 3, 31))
# Allow longer texts, and identify publishers by domain when the metadata includes one.
LONG_TEXT_DOMAIN_CLEANING = Cleaning(
    max_text_chars=8_000,
    publisher_members=(
        "source_domain",
        "source_norm",
        "publisher",
        "publication",
        "source",
        "outlet",
        "news_outlet",
    ),
)

_ARTICLE_COLUMNS = ("raw_id", "event_time_utc", "text", "source", "subset")


def feeds_to_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed files into an empty store, score the articles and export daily features."""
    tables = Tables(spark, folder)
    store = tables.new_store()
    return run_all_stages(
        store, tables.feeds(), tables.gate(), tables.model(), tables.calendar()
    )


def run_configured_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from 2008, with longer texts and the candidate model at 512 tokens."""
    tables = Tables(spark, folder)
    return run_all_stages(
        tables.new_store(),
        tables.feeds(),
        tables.gate(),
        tables.model("candidate", max_tokens=512, batch_size=128),
        TradingCalendar.for_window(LONG_WINDOW, tables.closures()),
        window=LONG_WINDOW,
        cleaning=LONG_TEXT_DOMAIN_CLEANING,
    )


def update_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental update: append the feeds to the store, score the backlog and export."""
    tables = Tables(spark, folder)
    store = tables.new_store(with_raw=True, with_scores=True)
    return run_all_stages(
        store,
        tables.feeds(),
        tables.gate(),
        tables.model(),
        tables.calendar(),
        append=True,
    )


def merge_redelivered_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feeds into the existing raw table, and return the inserted rows."""
    tables = Tables(spark, folder)
    store = tables.new_store(with_raw=True)
    report = maintenance.merge_feeds(store, tables.feeds())
    return store.raw.read_commits(report.commits).select(*schemas.RAW.names)


def reload_keeping_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load and score two feeds, then all three. ``scored_in`` is the run that computed a score."""
    tables = Tables(spark, folder)
    store = tables.new_store()
    keyword_filter = tables.gate()
    model = tables.model()

    def load_and_score(run_number: int, *feed_names: str) -> DataFrame:
        load_feeds(store, tables.feeds(*feed_names))
        report = score_store(store, keyword_filter, model)
        return store.scores.read_commits(report.commits).select(
            "raw_id",
            "sentiment_label",
            "sentiment_score",
            lit(run_number).alias("scored_in"),
        )

    scores_df = load_and_score(1, "feed_newspaper", "feed_forum").unionByName(
        load_and_score(2)
    )
    return store.raw.read().select(*_ARTICLE_COLUMNS).join(scores_df, "raw_id")


def backfill_year(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stored 2020 articles from the feeds, and return the full raw table."""
    tables = Tables(spark, folder)
    store = tables.new_store(with_raw=True, with_scores=True)
    commit = maintenance.backfill_year(store, tables.feeds(), REPUBLISHED_YEAR)
    inserted_df = store.raw.read_commits([commit]).select(
        "raw_id", lit(True).alias("is_new")
    )
    scored_df = store.scores.read().select("raw_id", lit(True).alias("has_score"))
    articles_df = store.raw.read().select(*_ARTICLE_COLUMNS)
    return (
        articles_df.join(inserted_df, "raw_id", "left")
        .join(scored_df, "raw_id", "left")
        .fillna(False)
    )


def score_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored scores that are orphaned, stale, irrelevant or null/NaN."""
    tables = Tables(spark, folder)
    return find_invalid_scores(tables.raw(), tables.scores(), tables.gate())


def repair_score_store(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the score table, and return it with the action applied to each row."""
    tables = Tables(spark, folder)
    store = tables.new_store(with_raw=True, with_scores=True)
    actions_df = maintenance.repair_scores(store, tables.gate(), tables.model())
    return store.scores.read().join(actions_df, "raw_id")


def upsert_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Publish features as of the start of 2025, then upsert features computed from all scores."""
    tables = Tables(spark, folder)
    scores_df = tables.scores()
    calendar = tables.calendar()
    published_table = ParquetTable(
        spark, new_scratch_path(spark, "published-features"), REVISED_FEATURES_SCHEMA
    )
    initial_scores_df = scores_df.where(col("event_time_utc") < INITIAL_PUBLISH_TIME)
    upsert_features(daily_features(initial_scores_df, calendar), published_table)
    upsert_features(daily_features(scores_df, calendar), published_table)
    return published_table.read()
