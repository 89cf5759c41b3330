"""Queries for feed ingestion and for auditing the feeds and the raw table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, element_at, input_file_name, split
from pyspark.sql.types import IntegerType

from session_signals import schemas
from session_signals.operators import feed_audits
from session_signals.operators.ingest import with_event_times
from session_signals.plans.ingest import load_feeds, quarantine_feeds
from session_signals.plans.maintenance import reprocess_quarantined
from session_signals.queries.tables import Tables
from session_signals.sources.feeds import list_feed_files, read_feeds
from session_signals.sources.lookups import create_local_df
from session_signals.sources.store import NewsStore

ROWS_PER_CHUNK = 500_000


def ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds into an empty store and return the raw table."""
    tables = Tables(spark, folder)
    store = tables.new_store()
    load_feeds(store, tables.feeds())
    return store.raw.read().select(*schemas.RAW.names)


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Load a third of the feed files, then reopen the store and resume the load."""
    tables = Tables(spark, folder)
    feeds = tables.feeds()
    root = tables.new_store().root
    files_per_chunk = math.ceil(len(list_feed_files(spark, feeds)) / 3)
    load_feeds(
        NewsStore(spark, root), feeds, files_per_chunk=files_per_chunk, max_chunks=1
    )
    reopened_store = NewsStore(spark, root)
    load_feeds(reopened_store, feeds, files_per_chunk=files_per_chunk)
    return reopened_store.raw.read().select(*schemas.RAW.names)


def ingest_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds in row-count chunks over two runs and tag articles with their commit."""
    tables = Tables(spark, folder)
    feeds = tables.feeds()
    root = tables.new_store().root
    quarter_row_count = math.ceil(read_feeds(spark, feeds).count() / 4)
    rows_per_chunk = max(1, min(ROWS_PER_CHUNK, quarter_row_count))
    load_feeds(
        NewsStore(spark, root), feeds, rows_per_chunk=rows_per_chunk, max_chunks=1
    )
    reopened_store = NewsStore(spark, root)
    load_feeds(reopened_store, feeds, rows_per_chunk=rows_per_chunk)

    nonempty_folders = [
        commit.folder for commit in reopened_store.raw.commits() if commit.years
    ]
    lookup_schema = schemas.schema(commit_number=IntegerType(), folder=schemas.STRING)
    commit_lookup = create_local_df(
        spark, enumerate(nonempty_folders, start=1), lookup_schema
    )
    # Data file paths end in <commit folder>/<year partition>/<file>.
    commit_folder = element_at(split(input_file_name(), "/"), -3)
    raw = reopened_store.raw.read().withColumn("folder", commit_folder)
    # Safe to broadcast: one row per commit, and the commit list is already on the driver.
    return raw.join(broadcast(commit_lookup), "folder").select(
        *schemas.RAW.names, "commit_number"
    )


def ingest_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a populated store from the feeds and compare each subset before and after."""
    tables = Tables(spark, folder)
    store = tables.new_store(with_raw=True)
    before = store.raw.read().groupBy("subset").agg(count("*").alias("rows_before"))
    load_feeds(store, tables.feeds())
    summary = feed_audits.subset_summary(store.raw.read())
    after = summary.drop("num_years").withColumnRenamed("row_count", "rows_after")
    return before.join(after, "subset", "full").fillna(0)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected feed rows and return them with their rejection reasons."""
    tables = Tables(spark, folder)
    store = tables.new_store()
    quarantine_feeds(store, tables.feeds())
    return store.quarantine.read().drop("raw_id")


def readmit_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected rows, then load those rejected only for an invalid trading date."""
    tables = Tables(spark, folder)
    store = tables.new_store()
    quarantine_feeds(store, tables.feeds())
    reprocess_quarantined(store)
    return store.raw.read().select(
        "event_time_utc", "date_utc", "text", "source", "subset"
    )


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count input rows per feed and in total."""
    feeds = Tables(spark, folder).feeds()
    return feed_audits.feed_row_counts(read_feeds(spark, feeds), feeds)


def resolve_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed row's event time, the field it was parsed from and its validation status."""
    timestamped_rows = with_event_times(Tables(spark, folder).delivered())
    return timestamped_rows.select(
        "feed", "date", "time_field", "event_time_utc", "status"
    )


def resolve_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed rows by publisher, subset and the metadata key that supplied the publisher."""
    return feed_audits.source_resolution(Tables(spark, folder).delivered())


def normalize_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed row's cleaned text and whether it was truncated to the length limit."""
    return feed_audits.preview_cleaned_texts(Tables(spark, folder).delivered())


def metadata_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the metadata keys and their JSON types in each feed."""
    return feed_audits.metadata_profile(Tables(spark, folder).delivered())


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows read, inserted and skipped in a dry run of appending feeds to the raw table."""
    tables = Tables(spark, folder)
    return feed_audits.ingest_audit(tables.delivered(), tables.raw())


def subset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the article count, date range and years covered per subset of the raw table."""
    return feed_audits.subset_summary(Tables(spark, folder).raw())


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and date range of the raw table."""
    return feed_audits.corpus_summary(Tables(spark, folder).raw())


def trading_date_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored articles by the session offset between trading date and publication time."""
    tables = Tables(spark, folder)
    return feed_audits.trading_date_shifts(tables.raw(), tables.calendar())
