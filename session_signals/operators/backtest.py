"""Walk-forward backtest of a trading rule based on the session features.

The window functions run over one row per session and lookback, about a thousand rows a year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lag,
    lit,
    product,
    row_number,
    signum,
    struct,
    year,
)

# Sums are rounded to this many decimals so that floating-point noise cannot affect a trade.
_DECIMALS = 6


def run_backtest(
    observations: DataFrame,
    lookbacks: Sequence[int] = (1, 5, 21, 63),
    cost: float = 0.0005,
) -> DataFrame:
    """Go long or short on the sign of trailing ``sent_sum``, earning ``next_return`` net of costs.

    Each year uses the lookback with the highest total net return over all prior years, with ties
    going to the shortest, so the first year is used only for selection. ``cost`` is charged per
    unit of turnover, and a missing return counts as 0. ``equity`` and ``hold_equity`` compound
    from 1.
    """
    session_window = Window.orderBy("session")
    lookback_window = Window.partitionBy("lookback")

    def build_signal(lookback: int) -> Column:
        rolling_sum = F.sum("sent_sum").over(
            session_window.rowsBetween(1 - lookback, Window.currentRow)
        )
        position = signum(F.round(rolling_sum, _DECIMALS)).cast("int")
        return struct(lit(lookback).alias("lookback"), position.alias("position"))

    def compute_net_return(window_spec: WindowSpec) -> Column:
        turnover = F.abs(col("position") - lag("position", default=0).over(window_spec))
        return col("position") * col("next_return") - cost * turnover

    prior_years_window = lookback_window.orderBy("year").rangeBetween(
        Window.unboundedPreceding, -1
    )
    rank_window = Window.partitionBy("session").orderBy(desc("record"), "lookback")
    return (
        observations.fillna(0, ["sent_sum", "next_return"])
        .select(
            "session",
            "next_return",
            array(*map(build_signal, lookbacks)).alias("rules"),
        )
        .select(
            "session", "next_return", year("session").alias("year"), inline("rules")
        )
        .withColumn("earned", compute_net_return(lookback_window.orderBy("session")))
        .withColumn(
            "record", F.round(F.sum("earned").over(prior_years_window), _DECIMALS)
        )
        .withColumn("place", row_number().over(rank_window))
        .where((col("place") == 1) & col("record").isNotNull())
        .withColumn("net_return", compute_net_return(session_window))
        .select(
            "session",
            "lookback",
            "position",
            "net_return",
            product(1 + col("net_return")).over(session_window).alias("equity"),
            product(1 + col("next_return")).over(session_window).alias("hold_equity"),
        )
    )
