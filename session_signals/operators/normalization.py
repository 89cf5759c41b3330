"""Normalize sentiment scores per source to remove publisher bias.

A z-score is a score's distance from its source's mean in sample standard deviations. It is 0 for a
null or NaN score and for a source with fewer than two distinct scores. Such rows still count as
articles.

There are two entry points. ``with_z_scores`` joins the baselines to add a z-score to every row.
Features that only aggregate z-scores can skip that join because the z-score is linear in the score:
``aggregate_score_cells`` pre-aggregates the rows into cells (summary statistics per source and
session), and ``aggregate_cell_features`` derives the z-score statistics from those. A source has at
most one cell per session, regardless of data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from session_signals.functions.labels import score_or_null
from session_signals.operators.skew import join_lookup


def drop_null_event_times(df: DataFrame) -> DataFrame:
    """Drop rows with a null event time, which are excluded from all features."""
    return df.where(col("event_time_utc").isNotNull())


def compute_source_baselines(
    scores: DataFrame, fitted_on: Column | None = None
) -> DataFrame:
    """Compute each source's row count and its valid scores' count, mean and standard deviation.

    ``fitted_on`` filters the scores used to fit the baseline. ``baseline_std`` is null for a source
    with fewer than two distinct scores.
    """
    score = score_or_null() if fitted_on is None else when(fitted_on, score_or_null())
    return scores.groupBy("source").agg(
        F.count("*").alias("source_rows"),
        F.count(score).alias("baseline_count"),
        avg(score).alias("baseline_mean"),
        when(F.min(score) < F.max(score), stddev_samp(score)).alias("baseline_std"),
    )


def join_baselines(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join the output of ``compute_source_baselines`` to rows or cells on ``source``."""
    return join_lookup(df, baselines, "source", weight="source_rows")


def z_score(value: Column) -> Column:
    """Return the z-score of ``value``. Requires the baseline columns."""
    z = try_divide(value - col("baseline_mean"), col("baseline_std"))
    return coalesce(z, lit(0.0))


def with_z_scores(scores: DataFrame) -> DataFrame:
    """Drop null event times and add ``sent_z``, normalized against each source's full history."""
    scores = drop_null_event_times(scores)
    return join_baselines(scores, compute_source_baselines(scores)).select(
        *scores.columns, z_score(score_or_null()).alias("sent_z")
    )


def z_feature_aggs() -> list[Column]:
    """Return aggregate expressions for the four sentiment features. Requires ``sent_z``."""
    return [
        F.count("*").alias("news_count"),
        avg("sent_z").alias("sent_mean"),
        coalesce(stddev_samp("sent_z"), lit(0.0)).alias("sent_std"),
        F.sum("sent_z").alias("sent_sum"),
    ]


def aggregate_score_cells(
    scores: DataFrame, *keys: str | Column, **extra_aggs: Column
) -> DataFrame:
    """Summarize scores per source and ``keys``. ``score_m2`` is the sum of squared deviations."""
    score = score_or_null()
    return scores.groupBy("source", *keys).agg(
        F.count("*").alias("row_count"),
        F.count(score).alias("score_count"),
        avg(score).alias("score_mean"),
        (var_pop(score) * F.count(score)).alias("score_m2"),
        F.min(score).alias("score_min"),
        F.max(score).alias("score_max"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def _between_group_sum_of_squares(count: Column, mean: Column) -> Column:
    """Return an aggregate expression for the sum of squares due to differences in group means."""
    sum_of_squares = F.sum(count * mean**2) - F.sum(count * mean) ** 2 / F.sum(count)
    return greatest(when(F.min(mean) < F.max(mean), sum_of_squares), lit(0.0))


def merge_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Merge cells into one per source and ``keys``."""
    count = col("score_count")
    mean = col("score_mean")
    return cells.groupBy("source", *keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(count).alias("score_count"),
        try_divide(F.sum(count * mean), F.sum(count)).alias("score_mean"),
        (F.sum("score_m2") + _between_group_sum_of_squares(count, mean)).alias(
            "score_m2"
        ),
        F.min("score_min").alias("score_min"),
        F.max("score_max").alias("score_max"),
    )


def with_pooled_baselines(
    cells: DataFrame,
    *partition_cols: str,
    order: str = "session",
    expanding: bool = False
) -> DataFrame:
    """Add a baseline pooled over all cells with the same source and ``partition_cols``.

    The number of cells per window partition must be bounded by the calendar. With ``expanding``,
    only cells up to and including the current one, sorted by ``order``, are pooled.
    """
    frame_end = Window.currentRow if expanding else Window.unboundedFollowing
    source_window = Window.partitionBy("source", *partition_cols).orderBy(order)
    frame = source_window.rangeBetween(Window.unboundedPreceding, frame_end)

    # Center on the first cell's mean to keep precision when the variance is small but the mean large.
    score_count = col("score_count")
    offset = col("score_mean") - col("origin")
    count = F.sum(score_count).over(frame)
    shift = try_divide(F.sum(score_count * offset).over(frame), count)
    m2 = (
        F.sum(col("score_m2") + score_count * offset * offset).over(frame)
        - count * shift * shift
    )
    has_variance = F.min("score_min").over(frame) < F.max("score_max").over(frame)
    stddev = sqrt(try_divide(greatest(m2, lit(0.0)), count - 1))
    return (
        cells.withColumn("origin", first("score_mean", ignorenulls=True).over(frame))
        .withColumns(
            {
                "baseline_mean": col("origin") + shift,
                "baseline_std": when(has_variance, stddev),
            }
        )
        .drop("origin")
    )


def aggregate_cell_features(
    cells: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate cells into the four sentiment features per ``keys``. Requires baseline columns."""
    row_count = col("row_count")
    score_count = col("score_count")
    zero = lit(0.0)
    valid_z = z_score(col("score_mean"))
    valid_m2 = coalesce(try_divide("score_m2", col("baseline_std") ** 2), zero)
    # Rows without a valid score contribute z = 0 to their cell's moments.
    normalized_cells = cells.withColumns(
        {
            "z_mean": valid_z * (score_count / row_count),
            "z_m2": valid_m2
            + valid_z * valid_z * (score_count / row_count) * (row_count - score_count),
        }
    )

    mean = col("z_mean")
    count = F.sum(row_count)
    z_sum = F.sum(row_count * mean)
    variance = try_divide(
        F.sum("z_m2") + _between_group_sum_of_squares(row_count, mean), count - 1
    )
    return normalized_cells.groupBy(*keys).agg(
        count.alias("news_count"),
        (z_sum / count).alias("sent_mean"),
        coalesce(sqrt(variance), zero).alias("sent_std"),
        z_sum.alias("sent_sum"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
