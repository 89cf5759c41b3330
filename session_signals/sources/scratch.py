"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from session_signals.sources.files import Files

_TEMPORARY_ROOT: ContextVar[str | None] = ContextVar("temporary_root", default=None)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="session-signals-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{_TEMPORARY_ROOT.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize_to_parquet`` wrote inside this block.

    Use ``materialize`` for results that must outlive the block.
    """
    with Files(spark).temporary_folder(get_scratch_root(spark)) as folder:
        token = _TEMPORARY_ROOT.set(folder)
        try:
            yield
        finally:
            _TEMPORARY_ROOT.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this block instead of at garbage collection.

    Persist every result with ``materialize_to_parquet`` or ``materialize``, because shuffle output
    cannot be reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Write ``df`` to a new Parquet table in the scratch folder and read it back.

    Use this instead of ``materialize`` in loops. A checkpoint inherits its plan's size estimate,
    which every join multiplies, so after a dozen iterations the huge estimate stalls planning.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
