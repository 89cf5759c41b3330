"""Jobs that load feeds into the raw table."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from session_signals.config import (
    DEFAULT_CLEANING_CONFIG,
    STUDY_WINDOW,
    Cleaning,
    StudyWindow,
)
from session_signals.operators.feed_audits import summarize_year_counts, year_counts
from session_signals.operators.ingest import (
    select_accepted_articles,
    select_rejected_rows,
    status_count_aggs,
    with_event_times,
)
from session_signals.plans.counts import ObservedCounts
from session_signals.plans.progress import LoadProgress, RowRange
from session_signals.schemas import LONG, STRING, schema
from session_signals.sources.feeds import (
    FeedFile,
    Feeds,
    FileVersion,
    list_feed_files,
    read_feed_files,
)
from session_signals.sources.lookups import create_local_df
from session_signals.sources.parquet_table import Commit, ParquetTable
from session_signals.sources.raw_ids import with_raw_ids
from session_signals.sources.store import NewsStore

log = logging.getLogger(__name__)

FILES_PER_CHUNK = 10_000
ROWS_PER_CORE = 500_000

# Below this many rows per core, each task would write a tiny file to each year partition.
_SMALL_LOAD_ROWS_PER_CORE = 100_000


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one load call, and the state of the raw table visible to readers afterwards.

    ``summary`` holds the table's row count, date range and year count, overall and per subset.
    """

    finished: bool
    rows_stored: int
    rows_read: int = 0
    rows_inserted: int = 0
    skipped_invalid: int = 0
    skipped_outside: int = 0
    summary: DataFrame | None = field(default=None, compare=False, repr=False)


def load_feeds(
    store: NewsStore,
    feeds: Feeds,
    append: bool = False,
    window: StudyWindow = STUDY_WINDOW,
    cleaning: Cleaning = DEFAULT_CLEANING_CONFIG,
    files_per_chunk: int = FILES_PER_CHUNK,
    rows_per_chunk: int | None = None,
    max_chunks: int | None = None,
) -> LoadReport:
    """Overwrite the raw table with the feeds' accepted rows, or add them if ``append`` is set.

    Feeds are loaded in chunks of ``rows_per_chunk`` (default: ``ROWS_PER_CORE`` per cluster core),
    and each chunk is committed together with its checkpoint. After an interruption, or after
    reaching ``max_chunks``, repeating the call resumes from the checkpoint, even mid-file. Readers
    see the old table until the final commit of a full load. Appends are idempotent: data already
    loaded is skipped, even if its files have since been copied or moved.
    """
    files = list_feed_files(store.spark, feeds)
    if not files and not append:
        raise FileNotFoundError(
            f"the feeds {dict(feeds)} have no files to replace the table with"
        )
    load_run = _LoadRun(store, files, append, window, cleaning)
    finished = load_run.run(files_per_chunk, rows_per_chunk, max_chunks)
    if finished and not append:
        store.files.withdraw_all_but(files)
        drop_orphan_scores(store)
    summary = summarize_raw_table(store)
    rows_stored = _log_summary(summarize_year_counts(store.year_counts.read()))
    report = LoadReport(finished, rows_stored, **load_run.counts, summary=summary)
    log.info("%s", report)
    return report


def append_files(
    store: NewsStore, files: Sequence[FeedFile], window: StudyWindow, cleaning: Cleaning
) -> None:
    """Append the files' rows that are not yet loaded to the raw table, without a report."""
    _LoadRun(store, files, True, window, cleaning).run(FILES_PER_CHUNK, None, None)


def is_load_pending(raw: ParquetTable) -> bool:
    """Return whether a full load has staged chunks but has not made its final commit."""
    return bool(raw.staged())


def require_finished_load(store: NewsStore) -> None:
    """Raise if a full load is pending, as another raw table write would abandon its staged chunks."""
    if is_load_pending(store.raw):
        raise ValueError(f"{store.raw.root} is being reloaded; finish the load first")


class _LoadRun:
    """A single run of a resumable load."""

    def __init__(
        self,
        store: NewsStore,
        files: Sequence[FeedFile],
        append: bool,
        window: StudyWindow,
        cleaning: Cleaning,
    ) -> None:
        if append:
            require_finished_load(store)
        self._store = store
        self._append = append
        self._window = window
        self._cleaning = cleaning
        self._rules = f"{window} {cleaning}"
        self._cores = store.spark.sparkContext.defaultParallelism
        self._versions = store.files.versions(files)
        self._commits = store.raw.commits() if append else self._resumable()
        self._progress = LoadProgress.of(self._commits)
        self.counts = Counter()

    def run(
        self, files_per_chunk: int, rows_per_chunk: int | None, max_chunks: int | None
    ) -> bool:
        """Commit the remaining chunks in order, and return whether the load is finished."""
        raw = self._store.raw
        if rows_per_chunk is None:
            rows_per_chunk = ROWS_PER_CORE * self._cores
        chunks = self._progress.chunks_left(
            self._versions, files_per_chunk, rows_per_chunk
        )
        if not chunks and not self._append:
            # The pending load's remaining files were removed, so finalize it with an empty chunk.
            chunks = [[]]
        is_resumed = self._commits and not self._append
        rows_staged = raw.read_commits(self._commits).count() if is_resumed else 0
        if not self._commits and raw.last_folder():
            log.info(
                "the raw table has rows but no load to resume, so they will be replaced"
            )

        for chunk_num, chunk in enumerate(chunks[:max_chunks], start=1):
            self._commit(chunk, is_last=chunk_num == len(chunks))
            rows_stored = rows_staged + self.counts["rows_inserted"]
            log.info(
                "chunk %d of %d: this load has stored %d rows",
                chunk_num,
                len(chunks),
                rows_stored,
            )
        return max_chunks is None or len(chunks) <= max_chunks

    def _resumable(self) -> list[Commit]:
        """Return the staged commits if their data is intact and their config and files unchanged."""
        staged_commits = self._store.raw.staged()
        progress = LoadProgress.of(staged_commits)
        is_valid = (
            all(commit.note["rules"] == self._rules for commit in staged_commits)
            and progress.files | progress.begun.keys()
            <= {v.key for v in self._versions}
            and self._store.raw.is_intact(staged_commits)
        )
        return staged_commits if is_valid else []

    def _commit(self, chunk: Sequence[RowRange], is_last: bool) -> None:
        raw = self._store.raw
        versions = [row_range.version for row_range in chunk]
        timestamped = with_event_times(
            self._rows_of(chunk), self._window, self._cleaning
        )
        timestamped = ObservedCounts(
            self._without_backfilled_years(timestamped, versions), status_count_aggs()
        )
        articles_df = select_accepted_articles(timestamped.rows, self._cleaning)
        articles_df = with_raw_ids(articles_df, self._store.files.numbers(versions))
        if (
            sum(stop - start for _, start, stop in chunk)
            < _SMALL_LOAD_ROWS_PER_CORE * self._cores
        ):
            articles_df = articles_df.withColumn("year", raw.year()).hint(
                "rebalance", "year"
            )

        metadata = LoadProgress.after(chunk).note() | {"rules": self._rules}
        if self._append:
            commit = raw.append(articles_df, **metadata)
        else:
            commit = raw.replace_in_steps(
                articles_df, first=not self._commits, last=is_last, **metadata
            )
        self._commits.append(commit)
        self.counts.update(
            timestamped.result() if commit.years else timestamped.recount()
        )

    def _rows_of(self, chunk: Sequence[RowRange]) -> DataFrame:
        df = read_feed_files(
            self._store.spark, [row_range.version.file for row_range in chunk]
        )
        for version, start, stop in chunk:
            if stop - start < version.rows:
                is_in_range = col("row_index").between(start, stop - 1)
                df = df.where(
                    (col("file_path") != version.file.file_path) | is_in_range
                )
        return df

    def _without_backfilled_years(
        self, df: DataFrame, versions: Sequence[FileVersion]
    ) -> DataFrame:
        paths = {version.key: version.file.file_path for version in versions}
        backfilled = [
            (paths[key], year) for key, year in self._progress.years if key in paths
        ]
        if not backfilled:
            return df
        backfilled_df = create_local_df(
            self._store.spark, backfilled, schema(file_path=STRING, year=LONG)
        )
        with_year_df = df.withColumn("year", self._store.raw.year())
        return with_year_df.join(
            broadcast(backfilled_df), backfilled_df.columns, "left_anti"
        )


def drop_orphan_scores(store: NewsStore) -> None:
    """Delete scores whose article was removed by a reload. Other scores keep a valid ``raw_id``."""
    if store.scores.last_folder():
        score_ids_df, raw_ids_df = (
            table.read().select("raw_id") for table in (store.scores, store.raw)
        )
        store.drop_scores(score_ids_df.join(raw_ids_df, "raw_id", "left_anti"))


def summarize_raw_table(store: NewsStore) -> DataFrame:
    """Return the raw table's row count, date range and year count, overall and per subset.

    The summary is built from the store's counts per subset and year, which are updated
    incrementally by reading only new commits.
    """
    counts_table = store.year_counts
    new_commits, previous_df = (
        store.raw.commits_after(counts_table.last_noted("raw_up_to")),
        counts_table.read(),
    )
    if new_commits is None:
        new_commits, previous_df = store.raw.commits(), previous_df.limit(0)
    if new_commits:
        replaced_years = [
            year for commit in new_commits for year in commit.replaces_years
        ]
        retained_df = previous_df.where(~counts_table.year().isin(replaced_years))
        counts_table.replace(
            year_counts(store.raw.read_commits(new_commits), retained_df),
            raw_up_to=new_commits[-1].folder,
        )
    return summarize_year_counts(counts_table.read())


def _log_summary(summary: DataFrame) -> int:
    """Log each summary row, and return the total row count."""
    total = 0
    for subset, row_count, *date_stats in summary.sortWithinPartitions(
        "subset"
    ).toLocalIterator():
        total = row_count if subset is None else total
        name = "total" if subset is None else subset
        log.info("%s: %d rows from %s to %s in %d years", name, row_count, *date_stats)
    return total


def quarantine_feeds(
    store: NewsStore, feeds: Feeds, window: StudyWindow = STUDY_WINDOW
) -> None:
    """Quarantine the rows a load rejects, with their reason. Each file is processed only once."""
    processed_keys = LoadProgress.of(store.quarantine.commits()).files
    versions = store.files.versions(list_feed_files(store.spark, feeds))
    for chunk in batched(
        (v for v in versions if v.key not in processed_keys), FILES_PER_CHUNK
    ):
        feed_df = read_feed_files(store.spark, [version.file for version in chunk])
        rejected_df = with_raw_ids(
            select_rejected_rows(feed_df, window), store.files.numbers(chunk)
        )
        store.quarantine.append(
            rejected_df, **LoadProgress({version.key for version in chunk}).note()
        )
