"""Shared utilities for streaming jobs.

Each job takes streaming DataFrames and returns a started query. With an ``interval`` such as
"1 minute" it runs until stopped; without one it processes the available data and exits. No job sets
a watermark, because articles can arrive years late and late data must not be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from session_signals.sources.parquet_table import ParquetTable


def start_stream(
    job_name: str,
    stream_df: DataFrame,
    output_table: ParquetTable,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The callback must be idempotent, since the last batch may be replayed. Each ``job_name`` has its
    own checkpoint, stored inside the output table so that it cannot outlive the data it tracks.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_table.root}/_streams/{job_name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def is_replay(table: ParquetTable, batch_id: int) -> bool:
    """Return whether the table's ``batch`` commit metadata shows this batch as already committed.

    Batch 0 is never a replay: it reinitializes the state, as required after a checkpoint reset.
    """
    return batch_id > 0 and table.last_noted("batch") == batch_id


def publish_changes(
    job_name: str,
    changes_df: DataFrame,
    output_table: ParquetTable,
    apply_changes: Callable[[DataFrame, DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``apply_changes`` exactly once per batch with its changes, the current output and its id.

    The callback must write the output in a single commit and record the id as ``batch`` metadata.
    Empty batches are skipped, except for batch 0.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Spark only commits a batch's state if the batch is fully consumed, even on replay.
            should_apply = batch_df.count() or batch_id == 0
            if should_apply and not is_replay(output_table, batch_id):
                apply_changes(
                    batch_df,
                    output_table.read() if batch_id else output_table.read_commits([]),
                    batch_id,
                )
        finally:
            batch_df.unpersist()

    return start_stream(
        job_name, changes_df, output_table, process_batch, interval, "update"
    )
