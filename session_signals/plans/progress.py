"""Checkpoint tracking for feed loads, and planning of the remaining chunks."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from session_signals.sources.feeds import FileVersion
from session_signals.sources.parquet_table import Commit
from session_signals.sources.raw_ids import MAX_FILES_PER_CHUNK


class RowRange(NamedTuple):
    """A range of a file's rows, from ``start`` (inclusive) to ``stop`` (exclusive)."""

    version: FileVersion
    start: int
    stop: int


@dataclass
class LoadProgress:
    """Load checkpoint, tracked by file key.

    ``files`` holds the fully loaded files, ``begun`` maps partially loaded files to their row
    offset, and ``years`` holds the (file key, year) pairs that were backfilled individually.
    """

    files: set[str] = field(default_factory=set)
    begun: dict[str, int] = field(default_factory=dict)
    years: set[tuple[str, int]] = field(default_factory=set)

    @classmethod
    def of(cls, commits: Iterable[Commit]) -> Self:
        progress = cls()
        for commit in commits:
            progress.files.update(commit.note.get("files", ()))
            progress.begun.update(commit.note.get("begun", {}))
            progress.years.update(map(tuple, commit.note.get("file_years", ())))
        return progress

    @classmethod
    def after(cls, chunk: Sequence[RowRange]) -> Self:
        return cls(
            files={version.key for version, _, stop in chunk if stop == version.rows},
            begun={
                version.key: stop for version, _, stop in chunk if stop < version.rows
            },
        )

    def note(self) -> dict:
        """Return the checkpoint as commit metadata, so it is saved atomically with the data."""
        return {
            "files": sorted(self.files),
            "begun": self.begun,
            "file_years": sorted(self.years),
        }

    def chunks_left(
        self, versions: Iterable[FileVersion], max_files: int, max_rows: int
    ) -> list[list[RowRange]]:
        """Split the rows not yet loaded into chunks. A chunk may end mid-file."""
        if min(max_files, max_rows) < 1:
            raise ValueError("a chunk must take at least one file and one row")
        chunks, capacity = [], 0
        for version in (
            version for version in versions if version.key not in self.files
        ):
            start, stop = self.begun.get(version.key, 0), None
            while stop != version.rows:
                if not capacity or len(chunks[-1]) == min(
                    max_files, MAX_FILES_PER_CHUNK
                ):
                    chunks.append([])
                    capacity = max_rows
                stop = min(version.rows, start + capacity)
                chunks[-1].append(RowRange(version, start, stop))
                capacity, start = capacity - (stop - start), stop
        return chunks
