"""File system utilities for any storage that Spark can access."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Files:
    """Hadoop FileSystem wrapper that only deletes folders allocated by the same instance."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("Path")
        self._own_folders: set[str] = set()

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def names(self, folder: str) -> list[str]:
        """List the folder's entry names, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str, overwrite: bool = False) -> None:
        """Rename a file. ``overwrite`` replaces an existing file, but never a non-empty folder."""
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        destination = self._path(self.absolute(target))
        context = self._hadoop_class("FileContext").getFileContext(
            destination.toUri(), self._conf
        )
        context.rename(self._path(self.absolute(source)), destination, options)

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Allocate a unique folder path under ``parent``, owned by this instance."""
        folder = f"{parent}/{prefix}{uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> bool:
        """Delete the folder if this instance owns it, and return whether it was deleted."""
        if folder not in self._own_folders:
            return False
        self._own_folders.remove(folder)
        fs, hadoop_path = self._locate(folder)
        return fs.delete(hadoop_path, True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder path under ``parent`` and delete the folder on exit."""
        folder = self.new_folder(parent, "_work-")
        try:
            yield folder
        finally:
            self.discard(folder)


class JsonLog:
    """An append-only, single-writer log that stores each JSON record in a numbered file."""

    def __init__(self, files: Files, folder: str) -> None:
        self._files = files
        self.folder = folder
        self._length = 0
        self._cache: dict[int, dict] = {}

    def catch_up(self) -> None:
        """Find the end of the log by exponential search, in O(log n) existence checks."""
        step = 1
        while step:
            if self._files.exists(self._file(self._length + step - 1)):
                self._length += step
                step *= 2
            else:
                step //= 2

    def newest_first(self) -> Iterator[dict]:
        """Iterate over the current records, newest first, reading each one lazily."""
        self.catch_up()
        return map(self._record, reversed(range(self._length)))

    def since(self, offset: int) -> list[dict]:
        """Return the current records starting at ``offset``, oldest first."""
        self.catch_up()
        return list(map(self._record, range(offset, self._length)))

    def append(self, record: dict) -> None:
        """Append a record. Fails if another writer has appended since the last ``catch_up``."""
        text = json.dumps(record)
        self._files.create_text(self._file(self._length), text)
        self._cache[self._length] = json.loads(text)
        self._length += 1

    def _file(self, offset: int) -> str:
        return f"{self.folder}/{offset:08d}.json"

    def _record(self, offset: int) -> dict:
        if offset not in self._cache:
            self._cache[offset] = json.loads(self._files.read_text(self._file(offset)))
        return self._cache[offset]
