"""Join sentiment to index prices. The price series has one row per session of the study window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    covar_samp,
    inline,
    isnan,
    lag,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.labels import score_or_null
from session_signals.operators.features import session_cells

_MIN_STDDEV = 1e-6


def _build_price_series(
    prices: DataFrame, calendar: TradingCalendar, window: StudyWindow, margin: int
) -> DataFrame:
    """Build the price and return series for the window, padded by ``margin`` sessions on each side.

    A missing, NaN or non-positive price becomes null, as do the two returns that depend on it.
    """
    start = calendar.step(window.first_day, -margin)
    end = calendar.step(window.last_day, margin)
    price = col("close_price")
    valid_prices = prices.where(~isnan(price) & (price > 0)).withColumnRenamed(
        "trade_date", "session"
    )
    return (
        calendar.sessions(prices.sparkSession, start, end)
        .join(valid_prices, "session", "left")
        .withColumn(
            "session_return", price / lag(price).over(Window.orderBy("session")) - 1
        )
    )


def session_returns(
    prices: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Return ``close_price``, ``session_return`` and ``next_return`` per session in the window."""
    return (
        _build_price_series(prices, calendar, window, margin=1)
        .withColumn(
            "next_return", F.lead("session_return").over(Window.orderBy("session"))
        )
        .where(window.holds("session"))
    )


def agent_observations(
    features: DataFrame,
    prices: DataFrame,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Join features to each session's price and returns. Features are 0 if it has no articles."""
    return (
        session_returns(prices, calendar, window)
        .join(features, "session", "left")
        .fillna(0, features.columns)
        .select(*features.columns, "close_price", "session_return", "next_return")
    )


def source_return_correlation(
    scores: DataFrame,
    prices: DataFrame,
    calendar: TradingCalendar,
    leads: Sequence[int] = (-1, 0, 1, 5),
    min_pairs: int = 10,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Correlate each source's mean score with the return at each session offset in ``leads``.

    The correlation is null if either series has near-zero variance.
    """
    lead_returns = [
        struct(
            lit(lead).alias("lead_sessions"),
            F.lead("session_return", lead)
            .over(Window.orderBy("session"))
            .alias("later_return"),
        )
        for lead in leads
    ]
    returns = (
        _build_price_series(prices, calendar, window, margin=max(map(abs, leads)) + 1)
        .select("session", array(*lead_returns).alias("leads"))
        .where(window.holds("session"))
        .select("session", inline("leads"))
        .dropna()
    )
    cells = session_cells(scores.where(score_or_null().isNotNull()), calendar)

    score_std = stddev_samp("score_mean")
    return_std = stddev_samp("later_return")
    correlation = when(
        least(score_std, return_std) >= _MIN_STDDEV,
        covar_samp("score_mean", "later_return") / (score_std * return_std),
    )
    return (
        # The returns are small enough to broadcast: one row per session in the window and lead.
        cells.join(broadcast(returns), "session")
        .groupBy("source", "lead_sessions")
        .agg(count("*").alias("pair_count"), correlation.alias("correlation"))
        .where(col("pair_count") >= min_pairs)
    )
