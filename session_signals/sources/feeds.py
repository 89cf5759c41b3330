"""Readers for input feeds. ``feeds`` maps each feed's name to a Parquet file, folder or glob."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    create_map,
    lit,
    octet_length,
    unix_millis,
    xxhash64,
)

from session_signals import schemas
from session_signals.schemas import LONG, STRING
from session_signals.sources.files import Files, literal_path
from session_signals.sources.lookups import create_empty_df
from session_signals.sources.scans import stream_folder

Feeds = Mapping[str, str]

_FEED_ROW_SCHEMA = schemas.schema(
    schemas.FEED,
    feed=STRING,
    file_path=STRING,
    file_size=LONG,
    file_time=LONG,
    row_index=LONG,
)


class FeedFile(NamedTuple):
    """Listing metadata for one feed file. ``name`` is its path relative to the feed root."""

    feed: str
    name: str
    file_path: str
    file_size: int
    file_time: int

    @property
    def place(self) -> str:
        """Logical file id, stable across file versions and changes to the feed's location."""
        return _digest(self.feed, self.name)

    @property
    def stamp(self) -> str:
        """Metadata fingerprint that changes whenever the content may have changed."""
        return _digest(*self)


class FileVersion(NamedTuple):
    """A content-hashed file. ``key`` is unchanged by touching, copying or moving the feed."""

    file: FeedFile
    key: str
    rows: int


def _digest(*parts: object) -> str:
    return hashlib.blake2b(json.dumps(parts).encode(), digest_size=12).hexdigest()


def _file_metadata_columns(feed: str) -> list[Column]:
    return [
        lit(feed).alias("feed"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_size").alias("file_size"),
        unix_millis("_metadata.file_modification_time").alias("file_time"),
    ]


def _union_feed_scans(scans: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feed scans, adding each row's source file metadata and row index."""
    feed_dfs = (
        scan.select(
            *schemas.FEED.names, *_file_metadata_columns(feed), "_metadata.row_index"
        )
        for feed, scan in scans.items()
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(*paths, recursiveFileLookup=True)


def read_feeds(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Read all feeds by column name. Unknown columns are ignored; missing ones read as empty."""
    return _union_feed_scans(
        {feed: _scan(spark, [path]) for feed, path in feeds.items()}
    )


def read_feed_files(spark: SparkSession, files: Iterable[FeedFile]) -> DataFrame:
    """Read only the given files, with the same schema as ``read_feeds``."""
    paths_by_feed = defaultdict(list)
    for file in files:
        paths_by_feed[file.feed].append(literal_path(unquote(file.file_path)))
    if not paths_by_feed:
        return create_empty_df(spark, _FEED_ROW_SCHEMA)
    return _union_feed_scans(
        {feed: _scan(spark, paths) for feed, paths in paths_by_feed.items()}
    )


def stream_feeds(spark: SparkSession, feeds: Feeds, files_per_batch: int) -> DataFrame:
    """Stream files as they arrive in the feed folders. Streaming counterpart of ``read_feeds``."""
    scans = {
        feed: stream_folder(spark, folder, schemas.FEED, files_per_batch)
        for feed, folder in feeds.items()
    }
    return _with_feed_depth(_union_feed_scans(scans), feeds)


def list_feed_files(spark: SparkSession, feeds: Feeds) -> list[FeedFile]:
    """List the feed files in a deterministic order without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listings = (
        reader.load(path).select(*_file_metadata_columns(feed))
        for feed, path in feeds.items()
    )
    return _collect_validated_files(
        _with_feed_depth(reduce(DataFrame.unionByName, listings), feeds)
    )


def list_batch_files(batch_df: DataFrame) -> list[FeedFile]:
    """List the source files of a ``stream_feeds`` micro-batch."""
    return _collect_validated_files(
        batch_df.drop(*schemas.FEED.names, "row_index").distinct()
    )


def read_file_versions(
    spark: SparkSession, files: Sequence[FeedFile]
) -> list[FileVersion]:
    """Count and checksum each file's rows on the executors, splitting large files across tasks."""
    if not files:
        return []
    # Spark's hash functions skip nulls, so include lengths to tell which column held each value.
    hash_columns = [
        "row_index",
        *schemas.FEED.names,
        *map(octet_length, schemas.FEED.names),
    ]
    file_stats_df = (
        read_feed_files(spark, files)
        .groupBy("file_path")
        .agg(
            count("*"), bit_xor(xxhash64(*hash_columns)), bit_xor(F.hash(*hash_columns))
        )
    )
    stats_by_path = defaultdict(
        lambda: [0], {path: stats for path, *stats in file_stats_df.collect()}
    )
    return [
        FileVersion(
            file,
            _digest(file.place, stats_by_path[file.file_path]),
            stats_by_path[file.file_path][0],
        )
        for file in files
    ]


def _split_path(path: str) -> list[str]:
    return re.sub(r"^[\w+.-]+:(//[^/]*)?", "", path).strip("/").split("/")


def _with_feed_depth(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Add ``feed_depth``, the number of leading path segments that make up the feed root."""
    fs, depth_entries = Files(df.sparkSession), []
    for feed, path in feeds.items():
        feed_root = re.sub(r"/[^/]*[*?\[{].*", "", fs.absolute(path))
        depth_entries += [lit(feed), lit(len(_split_path(feed_root)))]
    return df.withColumn("feed_depth", create_map(*depth_entries)[col("feed")])


def _collect_validated_files(listing_df: DataFrame) -> list[FeedFile]:
    """Collect a sorted file listing, raising if a file belongs to more than one feed.

    This collects one row per file, no more than the driver already holds to plan a scan of them.
    """
    files = []
    for feed, path, size, mtime, depth in listing_df.collect():
        segments = _split_path(path)
        files.append(
            FeedFile(
                feed, "/".join(segments[depth:] or segments[-1:]), path, size, mtime
            )
        )
    if len({file.file_path for file in files}) < len(files):
        raise ValueError("the feeds overlap: a file may belong to one feed only")
    return sorted(files)
