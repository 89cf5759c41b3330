"""Surrogate keys for stored articles.

A ``raw_id`` packs the feed file's number into the upper 32 bits and the row index within that file
into the lower 32. Identical articles therefore get distinct IDs, IDs are stable when an unchanged
file is reloaded, and assigning them needs no shuffle. A 64-bit hash could not guarantee
uniqueness: a hundred billion articles would produce hundreds of collisions.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    when,
)

from session_signals.schemas import LONG, STRING, schema
from session_signals.sources.feeds import FeedFile, FileVersion, read_file_versions
from session_signals.sources.files import JsonLog
from session_signals.sources.lookups import create_local_df

ROW_BITS = 32
# Jobs process files in chunks of at most this size, which bounds the file number broadcast.
MAX_FILES_PER_CHUNK = 200_000

_FILE_NUMBER_RANGE = range(-(2**31), 2**31)
_MIN_FREE_FILE_NUMBERS = 2**24


def with_raw_ids(
    feed_df: DataFrame, file_numbers: Mapping[FileVersion, int]
) -> DataFrame:
    """Add ``raw_id`` to one chunk of feed rows, using the numbers assigned to its files."""
    file_numbers_df = create_local_df(
        feed_df.sparkSession,
        [(version.file.file_path, number) for version, number in file_numbers.items()],
        schema(file_path=STRING, file_number=LONG),
    )
    raw_id = when(
        col("file_number").isNotNull() & (col("row_index") < 2**ROW_BITS),
        shiftleft("file_number", ROW_BITS) + col("row_index"),
    ).otherwise(raise_error(concat(lit("cannot number the rows of "), "file_path")))
    return (
        feed_df.join(broadcast(file_numbers_df), "file_path", "left")
        .withColumn("raw_id", raw_id)
        .drop("file_number")
    )


def find_free_file_numbers(used_ids_df: DataFrame) -> range:
    """Find a large range of unused file numbers, above the existing IDs if there is room."""
    file_number = shiftright("raw_id", ROW_BITS)
    bounds_df = used_ids_df.groupBy(shiftright("raw_id", 56)).agg(
        F.min(file_number), F.max(file_number)
    )
    used_ranges = sorted((low, high) for _, low, high in bounds_df.collect())
    if not used_ranges:
        return range(0, _FILE_NUMBER_RANGE.stop)
    starts = [_FILE_NUMBER_RANGE.start] + [high + 1 for _, high in used_ranges]
    stops = [low for low, _ in used_ranges] + [_FILE_NUMBER_RANGE.stop]
    gaps = list(map(range, starts, stops))
    return gaps[-1] if len(gaps[-1]) >= _MIN_FREE_FILE_NUMBERS else max(gaps, key=len)


class FileRegistry:
    """A persistent registry of the feed files seen by the store and their assigned numbers.

    File numbers are never reused. ``get_existing_ids`` returns the IDs that the store held before
    the first number was assigned. The log is replayed incrementally, so each record is read once.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: JsonLog,
        get_existing_ids: Callable[[], DataFrame],
    ) -> None:
        self._spark = spark
        self._log = log
        self._inherited_ids = get_existing_ids
        self._records_read = 0
        self._free: range | None = None
        self._by_stamp: dict[str, tuple[str, int]] = {}
        self._current: dict[str, str] = {}
        self._numbers: dict[str, int] = {}

    def versions(self, files: Sequence[FeedFile]) -> list[FileVersion]:
        """Identify files by content, reading only those with a new path, size or modification time.

        New versions are assigned their permanent file number here, before any row can use it.
        """
        self._catch_up()
        new_files = [file for file in files if file.stamp not in self._by_stamp]
        scanned = {
            version.file: version
            for version in read_file_versions(self._spark, new_files)
        }
        versions = [
            scanned.get(f) or FileVersion(f, *self._by_stamp[f.stamp]) for f in files
        ]
        changed_entries = [
            (file.stamp, file.place, key, row_count)
            for file, key, row_count in versions
            if file in scanned or self._current.get(file.place) != key
        ]
        if changed_entries:
            new_keys = [
                version.key for version in versions if version.key not in self._numbers
            ]
            self._take(len(new_keys), keys=new_keys, seen=changed_entries)
        return versions

    def numbers(self, versions: Sequence[FileVersion]) -> dict[FileVersion, int]:
        return {version: self._numbers[version.key] for version in versions}

    def single_use(self, versions: Sequence[FileVersion]) -> dict[FileVersion, int]:
        """Allocate one-off file numbers for a job that stores only a subset of the files' rows."""
        return dict(zip(versions, self._take(len(versions))))

    def withdraw_all_but(self, files: Sequence[FeedFile]) -> None:
        """Mark every registered file that is not in ``files`` as withdrawn."""
        self._catch_up()
        if removed_locations := self._current.keys() - {file.place for file in files}:
            self._take(0, withdrawn=sorted(removed_locations))

    def of_current_files(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``raw_id`` belongs to a withdrawn file or a superseded version."""
        self._catch_up()
        stale_rows = [
            (self._numbers[key],)
            for key in self._numbers.keys() - self._current.values()
        ]
        stale_df = create_local_df(self._spark, stale_rows, schema(stale=LONG))
        return df.join(
            stale_df, shiftright("raw_id", ROW_BITS) == col("stale"), "left_anti"
        )

    def _catch_up(self) -> None:
        for record in self._log.since(self._records_read):
            self._records_read += 1
            self._free = range(record["next"], record["end"])
            self._numbers.update(zip(record.get("keys", ()), count(record["first"])))
            for fingerprint, location, key, row_count in record.get("seen", ()):
                self._by_stamp[fingerprint] = key, row_count
                self._current[location] = key
            for location in record.get("withdrawn", ()):
                del self._current[location]

    def _take(self, num_files: int, **record_fields: Sequence) -> range:
        self._catch_up()
        free_range = (
            find_free_file_numbers(self._inherited_ids())
            if self._free is None
            else self._free
        )
        if num_files > len(free_range):
            raise OverflowError("the store has no unused range of raw ids left")
        allocation = {
            "first": free_range.start,
            "next": free_range.start + num_files,
            "end": free_range.stop,
        }
        self._log.append(allocation | record_fields)
        self._catch_up()
        return free_range[:num_files]
