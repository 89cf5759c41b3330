"""Helpers for streaming Parquet folders and repartitioning small scans."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from session_signals.sources.files import Files

# By default, Spark ignores files modified more than a week before the newest file.
_UNLIMITED_FILE_AGE = "36500d"

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under ``folder``, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
    return reader.parquet(folder)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to use idle cores before expensive per-row work.

    Large scans are returned unchanged. Spark's minimum split size is 4 MB, which holds tens of
    thousands of compressed articles.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if len(paths) >= num_cores:
        return df
    files = Files(df.sparkSession)
    total_bytes = sum(files.size(unquote(path)) for path in paths)
    num_splits = max(len(paths), total_bytes // _MIN_SPLIT_BYTES)
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df
