"""Separate publisher bias from session sentiment with a two-way ridge regression.

The model is score = global mean + source effect + session effect. Given the session effects, each
source effect has a closed form, so the system reduces to one unknown per trading day regardless of
the number of sources. The reduced system is solved by the conjugate gradient method. Each iteration
makes one distributed pass over the sources and returns one value per session.
"""

import json
from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    struct,
)

from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.labels import score_or_null
from session_signals.operators.features import session_cells
from session_signals.schemas import DOUBLE, LONG, STRING, schema
from session_signals.sources.lookups import (
    collect_bounded,
    create_empty_df,
    create_local_df,
)
from session_signals.sources.scratch import materialize

EFFECTS_SCHEMA = schema(kind=STRING, name=STRING, score_count=LONG, effect=DOUBLE)
MAX_SESSIONS = 200_000

_MAX_ITERATIONS = 2_000


def fit_source_session_effects(
    scores: DataFrame,
    calendar: TradingCalendar,
    penalty: float = 10.0,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Fit source and session effects by least squares with an L2 penalty of weight ``penalty``.

    Every effect is within ``tolerance`` of its exact value: the reduced system is diagonally
    dominant by at least the penalty, so bounding the residual also bounds the error.
    """
    spark = scores.sparkSession
    cells = materialize(
        session_cells(scores.where(score_or_null().isNotNull()), calendar).select(
            "source",
            col("session").cast("string").alias("session"),
            col("score_count").alias("n"),
            (col("score_count") * col("score_mean")).alias("total"),
        )
    )
    session_stats = cells.groupBy("session").agg(F.sum("n"), F.sum("total"))
    session_rows = sorted(collect_bounded(session_stats, MAX_SESSIONS, "sessions"))
    if not session_rows:
        return create_empty_df(spark, EFFECTS_SCHEMA)
    sessions, counts, totals = map(np.array, zip(*session_rows))
    global_mean = float(totals.sum() / counts.sum())

    source_stats = _aggregate_by_source(cells, sessions.tolist(), global_mean).persist()
    penalized_count = col("score_count") + penalty

    def apply_reduced_system(effects: np.ndarray) -> np.ndarray:
        source_term = _sum_per_session(
            source_stats, _sum_session_effects(effects) / penalized_count, len(sessions)
        )
        return (counts + penalty) * effects - source_term

    try:
        explained_by_source = _sum_per_session(
            source_stats, col("excess") / penalized_count, len(sessions)
        )
        rhs = totals - global_mean * counts - explained_by_source
        session_effects = _solve_conjugate_gradient(
            apply_reduced_system, rhs, counts + penalty, tolerance * penalty
        )
    finally:
        source_stats.unpersist()

    source_effect = (
        col("excess") - _sum_session_effects(session_effects)
    ) / penalized_count
    by_source = source_stats.select(
        lit("source"), "source", "score_count", source_effect
    ).toDF(*EFFECTS_SCHEMA.names)
    by_session = zip(
        repeat("session"), sessions.tolist(), counts.tolist(), session_effects.tolist()
    )
    return by_source.unionByName(create_local_df(spark, by_session, EFFECTS_SCHEMA))


def _aggregate_by_source(
    cells: DataFrame, sessions: list[str], global_mean: float
) -> DataFrame:
    """Compute each source's score count and total deviation from the global mean (``excess``).

    ``activity`` holds the source's per-session counts, so its size is at most ``len(sessions)``.
    """
    index_schema = schema(position=LONG, session=STRING)
    session_index = create_local_df(
        cells.sparkSession, enumerate(sessions), index_schema
    )
    return (
        cells.join(broadcast(session_index), "session")
        .groupBy("source")
        .agg(
            F.sum("n").alias("score_count"),
            F.sum(col("total") - global_mean * col("n")).alias("excess"),
            collect_list(struct("position", "n")).alias("activity"),
        )
    )


def _sum_session_effects(session_effects: np.ndarray) -> Column:
    """Sum the session effects for each source, weighted by its score count in each session."""
    effects_array = from_json(
        lit(json.dumps(session_effects.tolist())), "array<double>"
    )
    return aggregate(
        "activity",
        lit(0.0),
        lambda acc, cell: acc + cell["n"] * effects_array[cell["position"]],
    )


def _sum_per_session(
    source_stats: DataFrame, source_value: Column, session_count: int
) -> np.ndarray:
    """Sum a per-source value for each session, weighted by the source's score count in it."""
    sums = (
        source_stats.select("activity", source_value.alias("value"))
        .select("value", inline("activity"))
        .groupBy("position")
        .agg(F.sum(col("n") * col("value")).alias("total"))
        .toArrow()
    )
    return np.bincount(
        sums["position"].to_numpy(), sums["total"].to_numpy(), session_count
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradient with a diagonal preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if np.abs(residual).max() <= max_residual:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    raise ArithmeticError(f"the effects did not converge in {_MAX_ITERATIONS} steps")
