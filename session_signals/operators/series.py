"""Sentiment time series: gap-filled sessions, moving averages and trailing 24-hour windows.

The unpartitioned windows process only one row per session, about 252 a year.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.times import MICROS_PER_DAY
from session_signals.operators.normalization import drop_null_event_times, with_z_scores
from session_signals.operators.skew import join_lookup, with_running_totals


def fill_missing_sessions(
    features: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Return features for every session in the window, zero-filling sessions without articles."""
    sessions = calendar.sessions(
        features.sparkSession, window.first_day, window.last_day
    )
    return sessions.join(features, "session", "left").fillna(0)


def with_sessions_since_news(filled_features: DataFrame) -> DataFrame:
    """Add the number of sessions since the latest article, or null before the first article."""
    session_order = Window.orderBy("session")
    last_news_position = F.max(when(col("news_count") > 0, col("position"))).over(
        session_order
    )
    return (
        filled_features.withColumn("position", row_number().over(session_order))
        .withColumn("sessions_since_news", col("position") - last_news_position)
        .drop("position")
    )


def rolling_features(
    filled_features: DataFrame, spans: Sequence[int] = (5, 21), alpha: float = 0.1
) -> DataFrame:
    """Compute the lagged mean and moving averages over the output of ``fill_missing_sessions``.

    Simple moving averages weight articles equally. The exponential moving average (EMA) starts
    from 0 and gives the latest session the weight ``alpha``, its smoothing factor.
    """
    if not 0 < alpha < 1:
        raise ValueError("smoothing must lie between 0 and 1")
    session_order = Window.orderBy("session")

    def moving_average(span: int) -> Column:
        frame = session_order.rowsBetween(1 - span, Window.currentRow)
        mean = try_divide(
            F.sum("sent_sum").over(frame), F.sum("news_count").over(frame)
        )
        return coalesce(mean, lit(0.0)).alias(f"mean_{span}")

    # Beyond this lookback, a session's weight is below double precision.
    lookback = math.ceil(math.log(sys.float_info.epsilon) / math.log(1 - alpha))
    history = collect_list("sent_mean").over(
        session_order.rowsBetween(-lookback, Window.currentRow)
    )
    ema = aggregate(history, lit(0.0), lambda acc, x: alpha * x + (1 - alpha) * acc)
    return filled_features.select(
        "session",
        "sent_mean",
        lag("sent_mean").over(session_order).alias("previous_mean"),
        *map(moving_average, spans),
        ema.alias("decayed_mean"),
    )


def trailing_day_features(scores: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour count and mean z-score for every score with an event time.

    Each score emits a positive delta at its event time and a negative one 24 hours later, so the
    window aggregates are running totals of those deltas. The totals reset each UTC day, with the
    previous day's scores carried over at midnight, so that floating-point error does not
    accumulate over the years.
    """
    event_micros = unix_micros("event_time_utc")
    z = col("sent_z")

    def truncate_to_day(micros: Column) -> Column:
        return micros - pmod(micros, lit(MICROS_PER_DAY))

    def build_delta(micros: Column, sign: int, arrivals: int = 0) -> Column:
        return struct(
            micros.alias("instant"),
            lit(arrivals).alias("arrivals"),
            lit(sign).alias("count"),
            (sign * z).alias("z"),
        )

    entry_delta = build_delta(event_micros, 1, arrivals=1)
    carryover_delta = build_delta(truncate_to_day(event_micros) + MICROS_PER_DAY, 1)
    expiry_delta = build_delta(event_micros + MICROS_PER_DAY, -1)
    deltas = (
        with_z_scores(scores)
        .select(inline(array(entry_delta, carryover_delta, expiry_delta)))
        .groupBy("instant")
        .agg(*[F.sum(name).alias(name) for name in ("arrivals", "count", "z")])
        .withColumn("day", truncate_to_day(col("instant")))
    )
    window_stats = (
        with_running_totals(deltas, "day", "instant", ["count", "z"])
        .where(col("arrivals") > 0)
        .select(
            "instant",
            "arrivals",
            col("running_count").alias("window_count"),
            (col("running_z") / col("running_count")).alias("window_mean"),
        )
    )
    event_times = drop_null_event_times(scores).select(
        "raw_id", event_micros.alias("instant")
    )
    return join_lookup(event_times, window_stats, "instant", weight="arrivals").drop(
        "instant"
    )
