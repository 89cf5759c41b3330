"""Storage layout for articles, scores and published features."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from session_signals import schemas
from session_signals.sources.files import Files, JsonLog
from session_signals.sources.parquet_table import Commit, ParquetTable
from session_signals.sources.raw_ids import FileRegistry
from session_signals.sources.scratch import materialize


class NewsStore:
    """The tables under ``root``. Each is created on first write and reads as empty until then."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.raw = ParquetTable(
            spark, f"{root}/news_raw", schemas.STORED_RAW, "event_time_utc"
        )
        self.scores = ParquetTable(
            spark, f"{root}/news_scored", schemas.SCORES, "event_time_utc"
        )
        self.year_counts = ParquetTable(
            spark, f"{root}/year_counts", schemas.YEAR_COUNTS, "earliest_date"
        )
        self.quarantine = ParquetTable(spark, f"{root}/quarantine", schemas.QUARANTINE)
        self.live_features = ParquetTable(
            spark, f"{root}/live_features", schemas.FEATURES
        )
        self.session_cells = ParquetTable(
            spark, f"{root}/session_cells", schemas.SESSION_CELLS
        )
        self.features_csv = f"{root}/daily_sentiment.csv"
        self.coverage_csv = f"{root}/weekly_coverage.csv"
        files = Files(spark)
        self.files = FileRegistry(
            spark, JsonLog(files, f"{root}/file_numbers"), self._ids
        )
        # Scoring watermarks are stored inside the score table so that they are deleted with it.
        self._marks = JsonLog(files, f"{self.scores.root}/_examined")

    def tables(self) -> list[ParquetTable]:
        return [
            table for table in vars(self).values() if isinstance(table, ParquetTable)
        ]

    def adopt(self, raw: str | None = None, scores: str | None = None) -> Self:
        """Initialize a new store from existing Parquet tables without copying or modifying them."""
        if self.raw.commits() or self.raw.staged() or self.scores.commits():
            raise ValueError(
                f"{self.root} is in use; only a new store can adopt tables"
            )
        if raw:
            self.raw.adopt(raw)
        if scores:
            self.scores.adopt(scores)
        return self

    def keep_scores(self, retained_df: DataFrame) -> None:
        """Atomically overwrite the score table with a subset of it, keeping its model metadata."""
        self.scores.replace(retained_df, model=self.scores.last_noted("model"))

    def drop_scores(self, ids_df: DataFrame) -> None:
        """Atomically delete scores by ID, rewriting only the affected year partitions."""
        to_delete_df = self.scores.read().join(ids_df, "raw_id", "left_semi")
        to_delete_df = materialize(to_delete_df.select("raw_id", "event_time_utc"))
        if years := self.scores.years_in(to_delete_df):
            retained_df = self.scores.read(years).join(
                to_delete_df, "raw_id", "left_anti"
            )
            self.scores.replace_years(
                retained_df, years, model=self.scores.last_noted("model")
            )

    def unexamined(self, filter_digest: str) -> list[Commit]:
        """Return the raw commits not yet covered by a completed scoring run with this filter."""
        watermark = self._mark()
        pending = (
            self.raw.commits_after(watermark["raw"])
            if watermark and watermark["gate"] == filter_digest
            else None
        )
        return self.raw.commits() if pending is None else pending

    def mark_examined(self, filter_digest: str, raw_folder: str) -> None:
        """Record a watermark: every relevant article up to this raw commit has been scored."""
        self._marks.catch_up()
        self._marks.append(
            {
                "gate": filter_digest,
                "raw": raw_folder,
                "scores": self.scores.last_folder(),
            }
        )

    @contextmanager
    def keeping_examined_mark(self, same_articles: bool = False) -> Iterator[None]:
        """Renew the watermark after a job whose end result preserves every stored article's score.

        Set ``same_articles`` if the job only rewrites existing articles, so that an up-to-date
        watermark also advances past the rewrite.
        """
        watermark = self._mark()
        previous_raw_folder = self.raw.last_folder()
        yield
        if watermark:
            should_advance = same_articles and watermark["raw"] == previous_raw_folder
            self.mark_examined(
                watermark["gate"],
                self.raw.last_folder() if should_advance else watermark["raw"],
            )

    def _mark(self) -> dict | None:
        """Return the latest watermark, or None if absent or scores may have been deleted since."""
        watermark = next(self._marks.newest_first(), None)
        if watermark is None or watermark["scores"] is None:
            return watermark
        later_commits = self.scores.commits_after(watermark["scores"])
        return (
            None
            if later_commits is None
            or any(commit.replaces_years for commit in later_commits)
            else watermark
        )

    def _ids(self) -> DataFrame:
        return (
            self.raw.read().select("raw_id").union(self.scores.read().select("raw_id"))
        )
