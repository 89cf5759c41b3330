"""Store maintenance jobs: merge, backfill, quarantine reprocessing, score repair and compaction."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from session_signals import schemas
from session_signals.config import (
    DEFAULT_CLEANING_CONFIG,
    STUDY_WINDOW,
    Cleaning,
    StudyWindow,
)
from session_signals.models.catalog import Model
from session_signals.operators.ingest import (
    select_accepted_articles,
    find_already_stored_ids,
    with_event_times,
)
from session_signals.operators.relevance import KeywordGate
from session_signals.operators.score_audits import check_score_integrity
from session_signals.operators.skew import broadcast_if_small
from session_signals.plans.ingest import FILES_PER_CHUNK, require_finished_load
from session_signals.plans.progress import LoadProgress
from session_signals.plans.scoring import require_same_model, score_backlog
from session_signals.sources.feeds import (
    Feeds,
    FileVersion,
    list_feed_files,
    read_feed_files,
)
from session_signals.sources.files import Files
from session_signals.sources.lookups import create_empty_df
from session_signals.sources.parquet_table import Commit, ParquetTable
from session_signals.sources.raw_ids import with_raw_ids
from session_signals.sources.scratch import materialize, get_scratch_root
from session_signals.sources.store import NewsStore

log = logging.getLogger(__name__)

ARTICLES_PER_FILE = 500_000
SCORES_PER_FILE = 10_000_000


@dataclass(frozen=True)
class MergeReport:
    """Result of a merge. ``commits`` is empty if all files and articles were already loaded."""

    rows_inserted: int
    rows_already_held: int
    commits: list[Commit]


@contextmanager
def _stage_article_chunks(
    store: NewsStore,
    versions: Sequence[FileVersion],
    window: StudyWindow,
    cleaning: Cleaning,
    year: int | None = None,
) -> Iterator[DataFrame]:
    """Stage the files' accepted articles in chunks and yield them, optionally for one year only."""
    spark, raw_schema = store.spark, store.raw.schema
    with Files(spark).temporary_folder(get_scratch_root(spark)) as temp_dir:
        staging_dir = f"{temp_dir}/delivery"
        for chunk in batched(versions, FILES_PER_CHUNK):
            feed_df = read_feed_files(spark, [version.file for version in chunk])
            articles_df = select_accepted_articles(
                with_event_times(feed_df, window, cleaning), cleaning
            )
            if year is not None:
                articles_df = articles_df.where(store.raw.year() == year)
            with_ids_df = with_raw_ids(articles_df, store.files.single_use(chunk))
            with_ids_df.select(*raw_schema.names).write.mode("append").parquet(
                staging_dir
            )
        yield (
            spark.read.schema(raw_schema).parquet(staging_dir)
            if versions
            else create_empty_df(spark, raw_schema)
        )


def merge_feeds(
    store: NewsStore,
    feeds: Feeds,
    window: StudyWindow = STUDY_WINDOW,
    cleaning: Cleaning = DEFAULT_CLEANING_CONFIG,
) -> MergeReport:
    """Insert the feed articles that are missing from the raw table, matching on content.

    The files are marked as loaded, so appending them later is a no-op.
    """
    require_finished_load(store)
    versions = store.files.versions(list_feed_files(store.spark, feeds))
    new_keys = {version.key for version in versions} - LoadProgress.of(
        store.raw.commits()
    ).files
    with _stage_article_chunks(store, versions, window, cleaning) as incoming_df:
        existing_ids_df = materialize(
            find_already_stored_ids(incoming_df, store.raw.read())
        )
        existing_count = existing_ids_df.count()
        insert_count = incoming_df.count() - existing_count
        new_df = incoming_df.join(
            broadcast_if_small(existing_ids_df), "raw_id", "left_anti"
        )
        note = LoadProgress(files=new_keys).note()
        commits = [store.raw.append(new_df, **note)] if insert_count or new_keys else []
    log.info("inserted %d rows; %d were held already", insert_count, existing_count)
    return MergeReport(insert_count, existing_count, commits)


def backfill_year(
    store: NewsStore,
    feeds: Feeds,
    year: int,
    window: StudyWindow = STUDY_WINDOW,
    cleaning: Cleaning = DEFAULT_CLEANING_CONFIG,
) -> Commit:
    """Overwrite one UTC year's articles from the feeds, and delete that year's old scores.

    Scores are deleted first, so an interruption between the two steps leaves articles to rescore
    but no orphaned scores. Appending the same files later adds only their other years.
    """
    require_finished_load(store)
    versions = store.files.versions(list_feed_files(store.spark, feeds))
    if not versions:
        raise FileNotFoundError(
            f"the feeds {dict(feeds)} have no files to replace {year} with"
        )
    note = LoadProgress(years={(version.key, year) for version in versions}).note()
    with (
        _stage_article_chunks(store, versions, window, cleaning, year) as backfill_df,
        store.keeping_examined_mark(),
    ):
        store.drop_scores(store.raw.read(years=[year]).select("raw_id"))
        return store.raw.replace_years(backfill_df, [year], **note)


def repair_scores(store: NewsStore, gate: KeywordGate, model: Model) -> DataFrame:
    """Ensure exactly one valid score per relevant article, and return the ``action`` per ``raw_id``.

    A single commit deletes all invalid scores. Articles without a score are then processed as a
    regular backlog in resumable chunks, so an interruption never loses a valid score.
    """
    require_finished_load(store)
    require_same_model(store.scores, model)
    raw_df = store.raw.read()
    action = (
        when(~col("is_relevant"), "deleted")
        .when(~col("has_score"), "inserted")
        .when(col("problem").isNotNull(), "updated")
        .otherwise("kept")
    )
    actions_df = materialize(
        check_score_integrity(raw_df, store.scores.read(), gate)
        .where(col("has_score") | col("is_relevant"))
        .select(*schemas.SCORES.names, action.alias("action"))
    )
    counts = dict.fromkeys(("kept", "updated", "inserted", "deleted"), 0)
    counts.update(actions_df.groupBy("action").count().collect())

    if counts["updated"] or counts["deleted"]:
        store.keep_scores(actions_df.where(col("action") == "kept"))
    if counts["updated"] or counts["inserted"]:
        score_backlog(raw_df, store.scores, gate, model)
    log.info("repaired the score table: %s", counts)
    return actions_df.select("raw_id", "action")


def reprocess_quarantined(
    store: NewsStore,
    window: StudyWindow = STUDY_WINDOW,
    cleaning: Cleaning = DEFAULT_CLEANING_CONFIG,
) -> Commit:
    """Load recoverable quarantined rows that are not already in the raw table.

    These are rows with an invalid trading date but a valid publication time, and rows that now fall
    within a wider study window. Rows from files since corrected or withdrawn are excluded.
    """
    require_finished_load(store)
    quarantined_df = store.files.of_current_files(store.quarantine.read())
    has_bad_trading_date = col("reason") == "bad_date_trading"
    articles_df = select_accepted_articles(
        with_event_times(quarantined_df, window, cleaning, has_bad_trading_date),
        cleaning,
    )
    return store.raw.append(
        articles_df.join(store.raw.read().select("raw_id"), "raw_id", "left_anti")
    )


def compact_store(store: NewsStore, year: int | None = None) -> list[str]:
    """Compact all articles and scores, or one year's, into a few files with disjoint time ranges.

    Each table is swapped in a single commit, and ingest and scoring checkpoints are preserved.
    Superseded folders written by this store instance are deleted. Those from earlier runs are
    returned instead, so they can be deleted once no reader needs them.
    """
    require_finished_load(store)
    with store.keeping_examined_mark(same_articles=True):
        progress = LoadProgress.of(store.raw.commits() if year is None else [])
        _compact(store.raw, year, ARTICLES_PER_FILE, **progress.note())
        _compact(
            store.scores, year, SCORES_PER_FILE, model=store.scores.last_noted("model")
        )
    return store.raw.discard_own_unused() + store.scores.discard_own_unused()


def _compact(
    table: ParquetTable, year: int | None, rows_per_file: int, **note: object
) -> None:
    """Rewrite the table, or one year of it, range-partitioned and sorted by event time.

    Partitioning on ``raw_id`` as well splits timestamps that have more rows than fit in one file.
    """
    if table.last_folder() is None:
        return
    df = table.read(None if year is None else [year])
    partitioned_df = df.repartitionByRange(
        1 + df.count() // rows_per_file, "event_time_utc", "raw_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions(table.year(), "event_time_utc")
    if year is None:
        table.replace(sorted_df, **note)
    else:
        table.replace_years(sorted_df, [year], **note)
