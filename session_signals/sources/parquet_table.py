"""A Parquet table with atomic writes, backed by a commit log.

Spark's append and overwrite modes modify a folder file by file, so an interrupted job can leave a
partial write. Here every write goes to a new folder under ``data/`` and becomes visible only once
a commit record under ``_commits/`` references it. The record also stores the job's progress, so
data and progress are committed atomically. Replaced folders stay on disk for in-flight readers;
``unused_folders`` lists them.

A multi-write transaction stages every write but the last. Staged writes are persisted like any
other, but become visible to readers only when the final write commits the transaction.
"""

import posixpath
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from session_signals.functions.times import utc_year
from session_signals.schemas import DATE
from session_signals.sources.files import Files, JsonLog, literal_path
from session_signals.sources.lookups import create_empty_df

NULL_TIMESTAMP_YEAR = 0


@dataclass(frozen=True)
class Commit:
    """A record of one write: the folder added, the data replaced and job metadata (``note``)."""

    folder: str
    note: dict
    years: Sequence[int] = ()
    adopted: bool = False
    replaces_all: bool = False
    replaces_years: Sequence[int] = ()
    staged: bool = False
    continues: bool = False


class ParquetTable:
    """A table under ``root``, optionally partitioned by the UTC year of column ``year_of``.

    When partitioned, every write is split by year, so reads simply skip replaced partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        year_of: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.data_folder = f"{root}/data"
        self._year_of = year_of
        self._files = Files(spark)
        self._log = JsonLog(self._files, f"{root}/_commits")

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first. Empty if the table does not exist yet."""
        return list(self._current())[::-1]

    def staged(self) -> list[Commit]:
        """Return the open transaction's commits, oldest first. An unrelated write aborts it."""
        commits = []
        for commit in takewhile(lambda commit: commit.staged, self._newest_first()):
            commits.append(commit)
            if not commit.continues:
                break
        return commits[::-1]

    def last_folder(self) -> str | None:
        """Return the latest active commit's folder, for use as a cursor in ``commits_after``."""
        return next((commit.folder for commit in self._current()), None)

    def stream_commits(self) -> DataFrame:
        """Return a stream with one row per commit record, used to trigger downstream jobs."""
        self._files.make_folder(self._log.folder)
        return self.spark.readStream.text(
            literal_path(self._log.folder), pathGlobFilter="*.json"
        )

    def commits_after(self, folder: str | None) -> list[Commit] | None:
        """Return the commits after the one that wrote ``folder``, or None if it is not active."""
        later_commits = []
        for commit in self._current():
            if commit.folder == folder:
                return later_commits[::-1]
            later_commits.append(commit)
        return None

    def noted(self, key: str) -> list:
        """Return the metadata values for ``key`` across the active commits, oldest first."""
        return [commit.note[key] for commit in self.commits() if key in commit.note]

    def last_noted(self, key: str) -> Any:
        """Return the latest metadata value for ``key`` among the active commits, or None."""
        return next(
            (commit.note[key] for commit in self._current() if key in commit.note), None
        )

    def is_intact(self, commits: Sequence[Commit]) -> bool:
        """Return whether all data folders needed to read these commits still exist."""
        return all(self._files.exists(folder) for folder, _ in self._parts(commits))

    def unused_folders(self) -> list[str]:
        """List folders from replaced or incomplete writes, safe to delete while no job runs."""
        referenced = {folder for folder, _ in self._parts(self.commits())}
        referenced |= set(map(self._location, self.staged()))
        referenced_parents = {posixpath.dirname(folder) for folder in referenced}

        def find_unused(parent: str) -> Iterator[str]:
            for folder in (f"{parent}/{name}" for name in self._files.names(parent)):
                if folder in referenced_parents:
                    yield from find_unused(folder)
                elif folder not in referenced:
                    yield folder

        return (
            list(find_unused(self.data_folder))
            if self._files.exists(self.data_folder)
            else []
        )

    def discard_own_unused(self) -> list[str]:
        """Delete the unused folders written by this instance and return the remaining ones."""
        return [
            folder
            for folder in self.unused_folders()
            if not self._files.discard(folder)
        ]

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to ``years``. Later writes do not affect it."""
        return self.read_commits(self.commits(), years)

    def read_commits(
        self, commits: Sequence[Commit], years: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows written by ``commits``, excluding those that a later one replaced."""
        folder_groups = defaultdict(list)
        for folder, replaced_years in self._parts(commits, years):
            folder_groups[replaced_years].append(folder)
        df = self._scan(folder_groups.pop(None, []))
        for replaced_years, unpartitioned_folders in folder_groups.items():
            year_filter = lit(True) if years is None else self.year().isin(*years)
            df = df.unionByName(
                self._scan(unpartitioned_folders).where(
                    year_filter & ~self.year().isin(*replaced_years)
                )
            )
        return df

    def year(self) -> Column:
        """Return the expression for a row's partition year."""
        extract_year = (
            F.year if self.schema[self._year_of].dataType == DATE else utc_year
        )
        return coalesce(extract_year(self._year_of), lit(NULL_TIMESTAMP_YEAR))

    def years_in(self, df: DataFrame) -> list[int]:
        """Return the year partitions that ``df`` would be written to."""
        return [row[0] for row in df.select(self.year()).distinct().collect()]

    def adopt(self, path: str) -> Commit:
        """Initialize the table from existing Parquet data, which is never copied or modified."""
        if self.commits():
            raise ValueError(f"{self.root} already exists and cannot adopt {path}")
        if not self._files.exists(path):
            raise FileNotFoundError(path)
        return self._commit(Commit(self._files.absolute(path), note={}, adopted=True))

    def append(self, df: DataFrame, **note: object) -> Commit:
        return self._write(df, note)

    def replace(self, df: DataFrame, **note: object) -> Commit:
        return self._write(df, note, replaces_all=True)

    def replace_in_steps(
        self, df: DataFrame, first: bool, last: bool, **note: object
    ) -> Commit:
        """Write one step of a table overwrite that commits atomically with the last step."""
        return self._write(
            df, note, replaces_all=first, continues=not first, staged=not last
        )

    def replace_years(
        self, df: DataFrame, years: Collection[int], **note: object
    ) -> Commit:
        """Overwrite the given year partitions with ``df``. Other partitions are not rewritten."""
        if self._year_of is None:
            raise ValueError(f"{self.root} is not laid out by year")
        return self._write(df, note, replaces_years=sorted(years))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> Commit:
        """Upsert rows on non-null keys, rewriting only the affected year partitions."""
        updates_df = updates_df.persist()
        try:
            years = self.years_in(updates_df) if self._year_of else None
            merged_df = (
                self.read(years)
                .join(updates_df, list(keys), "left_anti")
                .unionByName(updates_df)
            )
            if years is None:
                return self.replace(merged_df)
            return self.replace_years(merged_df, years)
        finally:
            updates_df.unpersist()

    def _newest_first(self) -> Iterator[Commit]:
        return (Commit(**record) for record in self._log.newest_first())

    def _current(self) -> Iterator[Commit]:
        """Yield the active commits, newest first, reading the log lazily."""
        is_continued = False
        for commit in self._newest_first():
            if is_continued or not commit.staged:
                yield commit
                if commit.replaces_all:
                    return
                is_continued = commit.continues

    def _parts(
        self, commits: Sequence[Commit], years: Collection[int] | None = None
    ) -> Iterator[tuple[str, frozenset[int] | None]]:
        """Yield each folder to scan with its replaced years, or None if it needs no year filter."""
        replaced_years = set()
        for commit in reversed(commits):
            location = self._location(commit)
            if years is None and not replaced_years:
                yield location, None
            elif commit.adopted or (not commit.years and self._files.exists(location)):
                # Unpartitioned data. An empty write also has no partitions and may be deleted.
                yield location, frozenset(replaced_years)
            else:
                for year in commit.years:
                    if year not in replaced_years and (years is None or year in years):
                        yield f"{location}/year={year}", None
            replaced_years.update(commit.replaces_years)

    def _location(self, commit: Commit) -> str:
        return (
            commit.folder if commit.adopted else f"{self.data_folder}/{commit.folder}"
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(literal_path, folders), recursiveFileLookup=True)

    def _write(self, df: DataFrame, note: dict, **commit_fields: object) -> Commit:
        # Refresh the log first so that the commit fails if another writer commits mid-write.
        self._log.catch_up()
        location = self._files.new_folder(self.data_folder)
        df = df.select(*self.schema.names)
        years = []
        if self._year_of:
            df.withColumn("year", self.year()).write.partitionBy("year").parquet(
                location
            )
            years = [
                int(name.removeprefix("year=")) for name in self._files.names(location)
            ]
        else:
            df.write.parquet(location)
        return self._commit(
            Commit(posixpath.basename(location), note, years, **commit_fields)
        )

    def _commit(self, commit: Commit) -> Commit:
        self._log.append(asdict(commit))
        return commit
