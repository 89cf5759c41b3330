"""Detect breaking stories as bursts of articles from a single publisher.

A late-arriving score can extend any earlier run or merge two, so every run stays in state, however
short. State is keyed by source and period, which reduces skew from high-volume sources and bounds
the state per key. Each micro-batch appends a new version of only the periods whose bursts changed,
and ``get_current_bursts`` reads the latest versions.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    max_by,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType

from session_signals.functions.labels import score_or_null
from session_signals.operators.bursts import filter_bursts, merge_runs, to_microseconds
from session_signals.operators.normalization import drop_null_event_times
from session_signals.schemas import BOOLEAN, DOUBLE, LONG, STRING, schema
from session_signals.sources.parquet_table import ParquetTable
from session_signals.streaming.runner import publish_changes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Times are in microseconds. A run at a period boundary may continue in the adjacent period.
_RUN_SCHEMA = schema(
    first_time=LONG, last_time=LONG, news_count=LONG, score_count=LONG, score_sum=DOUBLE
)
_PERIOD_SCHEMA = schema(
    source=STRING, period=LONG, runs=ArrayType(schema(_RUN_SCHEMA, at_edge=BOOLEAN))
)
BURST_CHANGES = schema(_PERIOD_SCHEMA, version=LONG)

# Period length as a multiple of the gap, which also caps the number of runs per period.
_GAPS_PER_PERIOD = 4096
_MAX_COMMITS = 200

Run = tuple[int, int, int, int, float]


def burst_stream(
    scores: DataFrame,
    output_table: ParquetTable,
    gap: timedelta = timedelta(minutes=30),
    min_articles: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``BURST_CHANGES``: runs of ``min_articles`` or more, at most ``gap`` apart."""
    gap_us = to_microseconds(gap)
    period_us = gap_us * _GAPS_PER_PERIOD

    def get_burst_candidates(runs: list[Run], period: int) -> list[tuple]:
        flagged_runs = (
            (*r, r[0] - gap_us < period or r[1] + gap_us >= period + period_us)
            for r in runs
        )
        return [run for run in flagged_runs if run[2] >= min_articles or run[-1]]

    def update_run_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        previous_runs = list(map(tuple, state.get[0])) if state.exists else []
        batch_columns = (
            [batch[name].tolist() for name in _RUN_SCHEMA.names] for batch in batches
        )
        updated_runs = _merge_runs(
            [
                *previous_runs,
                *(run for columns in batch_columns for run in zip(*columns)),
            ],
            gap_us,
        )
        state.update((updated_runs,))
        source, period = key[0], int(key[1])
        if get_burst_candidates(updated_runs, period) != get_burst_candidates(
            previous_runs, period
        ):
            runs = [
                dict(zip([*_RUN_SCHEMA.names, "at_edge"], run))
                for run in get_burst_candidates(updated_runs, period)
            ]
            yield pd.DataFrame([(source, period, runs)], columns=_PERIOD_SCHEMA.names)

    def publish_batch(
        batch_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> None:
        versions_df = batch_df.withColumn("version", lit(batch_id).cast("long"))
        metadata = {"batch": batch_id, "gap": gap_us, "min_articles": min_articles}
        if batch_id and len(output_table.commits()) < _MAX_COMMITS:
            output_table.append(versions_df, **metadata)
        else:
            output_table.replace(
                _get_latest_versions(existing_df.unionByName(versions_df)), **metadata
            )

    event_time_us = unix_micros("event_time_utc")
    changes_df = (
        drop_null_event_times(scores)
        .select("source", event_time_us.alias("time"), score_or_null().alias("score"))
        .withColumn("slot", col("time") - pmod("time", lit(gap_us)))
        .mapInArrow(_preaggregate_slot_runs, schema(_RUN_SCHEMA, source=STRING))
        .withColumn("period", col("first_time") - pmod("first_time", lit(period_us)))
        .groupBy("source", "period")
        .applyInPandasWithState(
            update_run_state,
            _PERIOD_SCHEMA,
            schema(runs=ArrayType(_RUN_SCHEMA)),
            "update",
            "NoTimeout",
        )
    )
    return publish_changes("bursts", changes_df, output_table, publish_batch, interval)


def get_current_bursts(changes_table: ParquetTable) -> DataFrame:
    """Return the current bursts as ``BURSTS_SCHEMA``. Only period-boundary runs need merging."""
    gap = timedelta(microseconds=changes_table.last_noted("gap") or 0)
    timestamp_columns = {
        name: timestamp_micros(name) for name in ("first_time", "last_time")
    }
    runs_df = (
        _get_latest_versions(changes_table.read())
        .select("source", inline("runs"))
        .withColumns(timestamp_columns)
    )
    interior_runs_df = runs_df.where(~col("at_edge")).drop("at_edge")
    complete_runs_df = interior_runs_df.unionByName(
        merge_runs(runs_df.where("at_edge"), gap)
    )
    return filter_bursts(
        complete_runs_df, changes_table.last_noted("min_articles") or 0
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    aggregations = max_by("runs", "version").alias("runs"), F.max("version").alias(
        "version"
    )
    return versions_df.groupBy("source", "period").agg(*aggregations)


def _preaggregate_slot_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each gap-wide time slot before the shuffle so that no burst is a hot key."""
    aggregations = [
        ("time", "min"),
        ("time", "max"),
        ("time", "count"),
        ("score", "count"),
    ]
    for batch in batches:
        slots = pa.table(batch).group_by(["source", "slot"], use_threads=False)
        slots = slots.aggregate([*aggregations, ("score", "sum")])
        columns = [slots["_".join(aggregation)] for aggregation in aggregations]
        columns += [slots["score_sum"].fill_null(0), slots["source"]]
        yield from pa.table(columns, [*_RUN_SCHEMA.names, "source"]).to_batches()


def _merge_runs(runs: list[Run], gap: int) -> list[Run]:
    merged_runs = []
    for start, end, *totals in sorted(runs):
        if merged_runs and start - merged_runs[-1][1] <= gap:
            start, previous_end, *previous_totals = merged_runs.pop()
            end, totals = max(end, previous_end), [
                a + b for a, b in zip(previous_totals, totals)
            ]
        merged_runs.append((start, end, *totals))
    return merged_runs
