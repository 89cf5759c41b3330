"""Publisher reports: sentiment profiles, sentiment drift and source concentration per session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.labels import score_or_null
from session_signals.functions.times import utc_year
from session_signals.operators.features import session_cells
from session_signals.operators.normalization import (
    aggregate_score_cells,
    z_score,
    drop_null_event_times,
    with_pooled_baselines,
)
from session_signals.operators.robust import compute_medians


def tone_profile(scores: DataFrame) -> DataFrame:
    """Summarize each source's volume and scores. ``is_silenced`` means all its z-scores are 0."""
    source_scores = drop_null_event_times(scores).select(
        "source", score_or_null().alias("score")
    )
    score = col("score")
    profile = source_scores.groupBy("source").agg(
        count("*").alias("row_count"),
        count(score).alias("score_count"),
        count_if(score > 0).alias("positive_count"),
        count_if(score < 0).alias("negative_count"),
        avg(score).alias("score_mean"),
        stddev_samp(score).alias("score_std"),
        F.min(score).eqNullSafe(F.max(score)).alias("is_silenced"),
    )
    return profile.join(
        compute_medians(source_scores, "source", "score"), "source", "left"
    ).select(
        *profile.drop("is_silenced").columns,
        col("median").alias("score_median"),
        "is_silenced"
    )


def tone_drift(scores: DataFrame) -> DataFrame:
    """Compare each source's yearly mean score with the previous year and with its full history."""
    valid_scores = drop_null_event_times(scores).where(score_or_null().isNotNull())
    yearly_cells = aggregate_score_cells(
        valid_scores, utc_year("event_time_utc").alias("event_year")
    )
    prev_year_window = (
        Window.partitionBy("source").orderBy("event_year").rangeBetween(-1, -1)
    )
    mean = col("score_mean")
    return with_pooled_baselines(yearly_cells, order="event_year").select(
        "source",
        "event_year",
        "score_count",
        "score_mean",
        (mean - F.max(mean).over(prev_year_window)).alias("yearly_change"),
        z_score(mean).alias("drift"),
    )


def _sum_z_by_source_session(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow
) -> DataFrame:
    """Compute ``row_count`` and ``z_sum`` per source and session in the window."""
    return (
        with_pooled_baselines(session_cells(scores, calendar))
        .where(window.holds("session"))
        .withColumn("z_sum", col("score_count") * z_score(col("score_mean")))
    )


def source_influence(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Report each session's top source by article count and the source concentration.

    Also returns the mean z-score without the top source and with all sources weighted equally.
    """
    cells = _sum_z_by_source_session(scores, calendar, window)
    row_count = col("row_count")
    sort_key = struct((-row_count).alias("rank"), "source", "row_count", "z_sum")
    top = F.min(sort_key)
    total_rows = F.sum(row_count)
    mean_without_top = try_divide(
        F.sum("z_sum") - top["z_sum"], total_rows - top["row_count"]
    )
    return cells.groupBy("session").agg(
        count("*").alias("source_count"),
        top["source"].alias("top_source"),
        (top["row_count"] / total_rows).alias("top_share"),
        (F.sum(row_count**2) / total_rows**2).alias("concentration"),
        mean_without_top.alias("mean_without_top"),
        avg(col("z_sum") / row_count).alias("balanced_mean"),
    )


def session_uncertainty(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute each session's mean z-score and its cluster-robust standard error.

    A publisher's same-day articles tend to be correlated, so publishers rather than articles are
    treated as the independent observations. The error is null for a session with only one source.
    """
    row_count = col("row_count")
    z_sum = col("z_sum")
    source_count = count("*")
    total_rows = F.sum(row_count)
    mean = F.sum(z_sum) / total_rows
    sum_of_squares = (
        F.sum(z_sum**2)
        - 2 * mean * F.sum(z_sum * row_count)
        + mean**2 * F.sum(row_count**2)
    )
    std_error = (
        sqrt(
            greatest(sum_of_squares, lit(0.0))
            * try_divide(source_count, source_count - 1)
        )
        / total_rows
    )
    cells = _sum_z_by_source_session(scores, calendar, window)
    return cells.groupBy("session").agg(
        total_rows.alias("news_count"),
        source_count.alias("source_count"),
        mean.alias("sent_mean"),
        std_error.alias("standard_error"),
    )
