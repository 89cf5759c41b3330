"""Streaming jobs that incrementally update the published session features.

A new score shifts its source's baseline, which also changes the features of past sessions. Both
jobs therefore maintain moments per source and session ("cells") instead of rescanning old scores.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    sqrt,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from session_signals.config import (
    DEFAULT_CLEANING_CONFIG,
    STUDY_WINDOW,
    Cleaning,
    StudyWindow,
)
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.labels import score_or_null
from session_signals.models.catalog import Model
from session_signals.operators.features import (
    assign_sessions,
    features_from_cells,
    session_cells,
)
from session_signals.operators.normalization import merge_cells
from session_signals.operators.relevance import KeywordGate
from session_signals.plans.ingest import append_files
from session_signals.plans.scoring import score_store
from session_signals.sources.feeds import list_batch_files
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.store import NewsStore
from session_signals.streaming.runner import publish_changes, start_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CELL_COMMITS = 200

# Each source's cells are stored as a matrix with one row per field and one column per session.
_CELL_FIELDS = ("day", "rows", "scored", "mean", "variance", "least", "most")
_SUMS_SCHEMA = "day int, news_count long, sent_sum double, squares double"
# Repeated updates accumulate about this much rounding error, so a smaller variance counts as zero.
_NOISE_TOLERANCE = 1e-13


def feature_stream(
    scores: DataFrame,
    output_table: ParquetTable,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish daily features from a stream of scores.

    Each source's moments are held in Spark's keyed state, whose size is bounded by the calendar.
    A micro-batch computes deltas to the per-session sums and reads only its own sources' state.
    """

    def apply_deltas(
        deltas_df: DataFrame, current_df: DataFrame, batch_id: int
    ) -> None:
        count = col("news_count")
        total = col("sent_sum")
        sum_squares = col("sent_std") ** 2 * (count - 1) + total**2 / count
        variance = try_divide(col("squares") - total**2 / count, count - 1)
        features_df = (
            deltas_df.withColumn("session", date_from_unix_date("day"))
            .where(window.holds("session"))
            .unionByName(
                current_df.withColumn("squares", sum_squares), allowMissingColumns=True
            )
            .groupBy("session")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("news_count", "sent_sum", "squares")
                ]
            )
            .withColumn("sent_mean", total / count)
            .withColumn(
                "sent_std",
                when(variance > _NOISE_TOLERANCE, sqrt(variance)).otherwise(0.0),
            )
        )
        output_table.replace(features_df, batch=batch_id)

    deltas_df = (
        assign_sessions(scores, calendar)
        .select(
            "source", unix_date("session").alias("day"), score_or_null().alias("score")
        )
        .mapInArrow(
            _preaggregate_cells,
            ", ".join(["source string", *(f"{n} double" for n in _CELL_FIELDS)]),
        )
        .groupBy("source")
        .applyInPandasWithState(
            _update_source_state, _SUMS_SCHEMA, "cells binary", "update", "NoTimeout"
        )
    )
    return publish_changes("features", deltas_df, output_table, apply_deltas, interval)


def _preaggregate_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows into cells before the shuffle to avoid skew from high-volume sources."""
    score_aggs = [
        ("score", func) for func in ("count", "mean", "variance", "min", "max")
    ]
    for batch in batches:
        cells = pa.table(batch).group_by(["source", "day"], use_threads=False)
        cells = cells.aggregate([("day", "count"), *score_aggs])
        names = ["day", "day_count", *map("_".join, score_aggs)]
        columns = [
            cells["source"],
            *(cells[name].cast("double").fill_null(0) for name in names),
        ]
        yield from pa.table(columns, ["source", *_CELL_FIELDS]).to_batches()


def _update_source_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new cells into a source's state and yield the deltas of its per-session sums."""
    previous = updated = np.frombuffer(state.get[0] if state.exists else b"").reshape(
        len(_CELL_FIELDS), -1
    )
    for batch in batches:
        updated = _merge_cells_by_day(
            np.hstack([updated, batch[list(_CELL_FIELDS)].to_numpy().T])
        )
    state.update((updated.tobytes(),))
    deltas = _compute_z_sums(updated)
    deltas[:, updated[0].searchsorted(previous[0])] -= _compute_z_sums(previous)
    counts = {
        "day": updated[0].astype(np.int32),
        "news_count": deltas[0].astype(np.int64),
    }
    yield pd.DataFrame(counts | {"sent_sum": deltas[1], "squares": deltas[2]})


def _merge_cells_by_day(cells: np.ndarray) -> np.ndarray:
    """Merge cells into one per day, sorted by day."""
    day, row_count, score_count, mean, variance, min_score, max_score = cells
    days, day_idx = np.unique(day, return_inverse=True)
    count = np.bincount(day_idx, score_count)
    day_mean = np.bincount(day_idx, score_count * mean) / np.maximum(count, 1)
    m2 = np.bincount(
        day_idx, score_count * (variance + (mean - day_mean[day_idx]) ** 2)
    )
    day_min = np.full(len(days), np.inf)
    day_max = np.full(len(days), -np.inf)
    np.minimum.at(day_min, day_idx[score_count > 0], min_score[score_count > 0])
    np.maximum.at(day_max, day_idx[score_count > 0], max_score[score_count > 0])
    day_var = m2 / np.maximum(count, 1)
    return np.array(
        [
            days,
            np.bincount(day_idx, row_count),
            count,
            day_mean,
            day_var,
            day_min,
            day_max,
        ]
    )


def _compute_z_sums(cells: np.ndarray) -> np.ndarray:
    """Return each cell's row count, z-score sum and sum of squares, using the pooled baseline."""
    _, row_count, score_count, mean, variance, min_score, max_score = cells
    if not score_count.any() or min_score.min() == max_score.max():
        return np.array([row_count, 0 * row_count, 0 * row_count])
    centered_mean = mean - np.average(mean, weights=score_count)
    sum_squares = score_count * (variance + centered_mean**2)
    stddev = np.sqrt(sum_squares.sum() / (score_count.sum() - 1)) or np.inf
    return np.array(
        [row_count, score_count * centered_mean / stddev, sum_squares / stddev**2]
    )


def feeds_to_features_stream(
    feeds_df: DataFrame,
    store: NewsStore,
    gate: KeywordGate,
    model: Model,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
    cleaning: Cleaning = DEFAULT_CLEANING_CONFIG,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest and score each micro-batch of ``stream_feeds``, then refresh the live features.

    Each step is idempotent and derives its pending work from the store. A batch interrupted between
    steps is therefore completed on restart, and rows ingested by other jobs are scored as well.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_files(store, list_batch_files(batch_df), window, cleaning)
        score_store(store, gate, model)
        sync_session_cells(store.session_cells, store.scores, calendar)
        store.live_features.replace(
            features_from_cells(store.session_cells.read(), window)
        )

    return start_stream("whole_flow", feeds_df, store.raw, process_batch, interval)


def sync_session_cells(
    cells: ParquetTable, scores: ParquetTable, calendar: TradingCalendar
) -> None:
    """Incrementally update the session cells table from the scores table.

    Appends cells for new commits and periodically compacts the table. A full rebuild is only needed
    after scores have been deleted.
    """
    pending = scores.commits_after(cells.last_noted("scores_up_to"))
    needs_rebuild = pending is None or any(commit.replaces_years for commit in pending)
    pending = scores.commits() if needs_rebuild else pending
    if not pending:
        return
    new_df = session_cells(scores.read_commits(pending), calendar)
    metadata = {"scores_up_to": pending[-1].folder}
    if needs_rebuild:
        cells.replace(new_df, **metadata)
    elif len(cells.commits()) < _MAX_CELL_COMMITS:
        cells.append(new_df, **metadata)
    else:
        cells.replace(
            merge_cells(cells.read().unionByName(new_df), "session"), **metadata
        )
