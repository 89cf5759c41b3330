"""Exact medians and Huber location estimates for groups that may be too large for one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.operators.article_features import session_z_scores
from session_signals.operators.skew import with_running_totals

# Huber's tuning constant for 95% efficiency on normally distributed data.
HUBER_DELTA = 1.345


def compute_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values per key."""
    counts = df.where(col(value_col).isNotNull()).groupBy(key_col, value_col).count()
    running_count = col("running_count")
    midpoint = col("total_count") / 2
    # Either one value's rank range contains the midpoint, or two ranges meet there and are averaged.
    return (
        with_running_totals(counts, key_col, value_col, ["count"])
        .where((running_count - col("count") <= midpoint) & (midpoint <= running_count))
        .groupBy(key_col)
        .agg(avg(value_col).alias("median"))
    )


def compute_huber_locations(
    df: DataFrame, key_col: str, value_col: str, delta: float = HUBER_DELTA
) -> DataFrame:
    """Compute ``count``, ``mean`` and the Huber location estimate (``centre``) per key.

    The estimate is the root of the sum of clipped residuals (psi, stored in the ``pull`` column).
    That sum is piecewise linear and non-increasing in the location, with knots at each value plus
    and minus ``delta``. Running totals evaluate it at every knot, so the root is found exactly by
    linear interpolation, without iterating. If the sum is zero on a whole interval, the estimate
    is the interval's midpoint.
    """
    x = col(value_col)
    knot = col("knot")
    psi = col("pull")

    def build_knot(position: Column, entering: int, leaving: int) -> Column:
        return struct(
            position.alias("knot"),
            lit(entering).alias("entering"),
            lit(leaving).alias("leaving"),
            ((entering - leaving) * x).alias("near_sum"),
        )

    sum_cols = ["entering", "leaving", "near_sum"]
    knots = (
        df.select(
            key_col,
            inline(array(build_knot(x - delta, 1, 0), build_knot(x + delta, 0, 1))),
        )
        .groupBy(key_col, "knot")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )

    entered = col("running_entering")
    exited = col("running_leaving")
    prev_entered = entered - col("entering")
    prev_exited = exited - col("leaving")

    def sum_clipped_residuals(entered_count: Column, exited_count: Column) -> Column:
        return delta * (col("total_entering") - entered_count - exited_count)

    unclipped_sum = col("running_near_sum") - (entered - exited) * knot
    # Next to an interval where every residual is clipped, psi is an integer multiple of delta.
    # Computing it from counts alone detects a flat zero segment without floating-point error.
    psi_at_knot = (
        when(entered == exited, sum_clipped_residuals(entered, exited))
        .when(
            prev_entered == prev_exited,
            sum_clipped_residuals(prev_entered, prev_exited),
        )
        .otherwise(sum_clipped_residuals(entered, exited) + unclipped_sum)
    )
    below_root = when(psi > 0, knot)
    above_root = when(psi < 0, knot)
    at_root = when(psi == 0, knot)
    lower = F.max(below_root)
    lower_psi = max_by(psi, below_root)
    upper = F.min(above_root)
    upper_psi = min_by(psi, above_root)
    interpolated_root = lower + (upper - lower) * lower_psi / (lower_psi - upper_psi)
    return (
        with_running_totals(knots, key_col, "knot", sum_cols)
        .withColumn("pull", psi_at_knot)
        .groupBy(key_col)
        .agg(
            F.sum("entering").alias("count"),
            (F.sum(col("entering") * (knot + delta)) / F.sum("entering")).alias("mean"),
            coalesce((F.min(at_root) + F.max(at_root)) / 2, interpolated_root).alias(
                "centre"
            ),
        )
    )


def robust_features(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute each session's mean z-score and a Huber estimate that is robust to outliers."""
    locations = compute_huber_locations(
        session_z_scores(scores, calendar, window), "session", "sent_z"
    )
    return locations.withColumnsRenamed(
        {"count": "news_count", "mean": "sent_mean", "centre": "robust_mean"}
    )
