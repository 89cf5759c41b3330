"""Sentiment features per trading session, computed from the score table alone.

The study window filter is applied last, so rows outside it still contribute to their source's
baseline.
"""

from collections.abc import Mapping, Sequence
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from session_signals.config import STUDY_WINDOW, SUBSET_LABELS, StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.evaluation import evaluate_once
from session_signals.functions.labels import score_or_null
from session_signals.functions.times import MICROS_PER_DAY
from session_signals.operators.normalization import (
    aggregate_cell_features,
    join_baselines,
    aggregate_score_cells,
    compute_source_baselines,
    drop_null_event_times,
    with_pooled_baselines,
)
from session_signals.operators.scoring import Classifier, classify

PERIOD_GRAINS = ("week", "month", "quarter", "year")

# Cutoff times in the exchange's time zone. None means each day's actual close.
CUTOFF_RULES = {
    "open": time(9, 30),
    "afternoon": time(15, 30),
    "close": time(16),
    "actual_close": None,
}


def assign_sessions(df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Drop null event times, then add ``cutoff_day`` and the first ``session`` on or after it."""
    return (
        drop_null_event_times(df)
        .withColumn("cutoff_day", calendar.cutoff_day("event_time_utc"))
        .withColumn("session", evaluate_once(calendar.session_from(col("cutoff_day"))))
    )


def session_cells(scores: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Aggregate the scores that have an event time into moments per source and session."""
    return aggregate_score_cells(assign_sessions(scores, calendar), "session")


def features_from_cells(
    cells: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute ``daily_features`` from session cells. A source and session may span many cells."""
    return aggregate_cell_features(with_pooled_baselines(cells), "session").where(
        window.holds("session")
    )


def daily_features(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute article count and mean, standard deviation and sum of z per non-empty session.

    Baselines span each source's full history, so new scores revise past sessions. For features
    without this look-ahead bias, see ``point_in_time_features`` and ``frozen_baseline_features``.
    """
    return features_from_cells(session_cells(scores, calendar), window)


def point_in_time_features(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute features using each source's expanding baseline as of the session's close."""
    cells = with_pooled_baselines(session_cells(scores, calendar), expanding=True)
    return aggregate_cell_features(cells, "session").where(window.holds("session"))


def fit_training_baselines(
    scores: DataFrame, calendar: TradingCalendar, last_session: date
) -> DataFrame:
    """Fit each source's baseline on the sessions up to and including ``last_session``."""
    return compute_source_baselines(
        drop_null_event_times(scores), fitted_on=calendar.session() <= last_session
    )


def frozen_baseline_features(
    scores: DataFrame,
    baselines: DataFrame,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute features using the given baselines. Sources without a baseline get z = 0."""
    cells = session_cells(scores, calendar).join(baselines, "source", "left")
    return aggregate_cell_features(cells, "session").where(window.holds("session"))


def cutoff_sweep_features(
    scores: DataFrame,
    calendar: TradingCalendar,
    rules: Mapping[str, time | None] = CUTOFF_RULES,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute features per ``rule`` and session for several cutoff times in a single scan."""

    def session_for_cutoff(cutoff: time | None) -> Column:
        if cutoff is None:
            return calendar.session_from(calendar.actual_cutoff_day("event_time_utc"))
        return calendar.session_from(calendar.cutoff_day("event_time_utc", cutoff))

    rule_names = list(rules)
    cells = aggregate_score_cells(
        drop_null_event_times(scores),
        *[session_for_cutoff(rules[name]).alias(name) for name in rule_names],
    )
    cells = with_pooled_baselines(cells, order=rule_names[0])
    id_columns = [column for column in cells.columns if column not in rule_names]
    rule_cells = cells.unpivot(id_columns, rule_names, "rule", "session")
    return aggregate_cell_features(rule_cells, "rule", "session").where(
        window.holds("session")
    )


def subset_features(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute features per session and subset, with counts of positive and negative articles."""
    cells = aggregate_score_cells(
        assign_sessions(scores, calendar),
        "session",
        "subset",
        positives=count_if(score_or_null() > 0),
        negatives=count_if(score_or_null() < 0),
    )
    # Subset cardinality is unbounded, so a source's cells cannot be pooled in a window partition.
    return aggregate_cell_features(
        join_baselines(cells, compute_source_baselines(drop_null_event_times(scores))),
        "session",
        "subset",
        positive_count=F.sum("positives"),
        negative_count=F.sum("negatives"),
    ).where(window.holds("session"))


def phase_features(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute features per session and the market ``phase`` in which articles were published.

    A date without a time parses to midnight UTC, so such articles get the phase ``date_only``.
    """
    is_midnight = unix_micros("event_time_utc") % MICROS_PER_DAY == 0
    phase = when(is_midnight, "date_only").otherwise(calendar.phase())
    cells = aggregate_score_cells(
        assign_sessions(scores, calendar), "session", phase.alias("phase")
    )
    features = aggregate_cell_features(with_pooled_baselines(cells), "session", "phase")
    return features.where(window.holds("session"))


def ablation_features(
    scores: DataFrame,
    calendar: TradingCalendar,
    subsets: Sequence[str] = tuple(SUBSET_LABELS),
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Recompute the features and baselines with each subset left out in turn."""
    listed_subset = when(col("subset").isin(*subsets), col("subset")).alias("listed")
    ablated_cells = (
        aggregate_score_cells(
            assign_sessions(scores, calendar), "session", listed_subset
        )
        .withColumn("left_out", explode(lit(list(subsets))))
        .where(~col("listed").eqNullSafe(col("left_out")))
    )
    features = aggregate_cell_features(
        with_pooled_baselines(ablated_cells, "left_out"), "left_out", "session"
    )
    return features.where(window.holds("session"))


def period_features(
    scores: DataFrame,
    calendar: TradingCalendar,
    grains: Sequence[str] = PERIOD_GRAINS,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute features per calendar period at each grain, weighted by article, not by session."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("session", grain).alias("period_start"))
        for grain in grains
    ]
    cells = (
        with_pooled_baselines(session_cells(scores, calendar))
        .where(window.holds("session"))
        .select("*", inline(array(*periods)))
    )
    return aggregate_cell_features(cells, "grain", "period_start")


def model_change_impact(
    articles: DataFrame,
    base: Classifier,
    candidate: Classifier,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute, per session, the number of labels the candidate changes and each model's mean z."""
    base_scores = classify(assign_sessions(articles, calendar), base).select(
        "source",
        "session",
        "text",
        col("sentiment_label").alias("base_label"),
        col("sentiment_score").alias("base"),
    )
    paired_scores = classify(base_scores, candidate).select(
        "source",
        "session",
        (col("sentiment_label") != col("base_label")).alias("changed"),
        "base",
        col("sentiment_score").alias("candidate"),
    )
    model_scores = paired_scores.unpivot(
        ["source", "session", "changed"],
        ["base", "candidate"],
        "model",
        "sentiment_score",
    )
    cells = aggregate_score_cells(
        model_scores, "session", "model", changes=count_if("changed")
    )
    features = aggregate_cell_features(
        with_pooled_baselines(cells, "model"),
        "session",
        "model",
        changed_count=F.sum("changes"),
    )

    def mean_for_model(model: str) -> Column:
        return F.max(when(col("model") == model, col("sent_mean"))).alias(
            f"{model}_mean"
        )

    return (
        features.where(window.holds("session"))
        .groupBy("session", "news_count", "changed_count")
        .agg(mean_for_model("base"), mean_for_model("candidate"))
    )
