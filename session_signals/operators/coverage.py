"""Article volume per feed over time, by UTC calendar day.

Articles are first aggregated per day and subset; all window functions run over those counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from session_signals.config import SUBSET_LABELS
from session_signals.functions.times import utc_date, week_end
from session_signals.operators.normalization import drop_null_event_times

LISTED_SUBSETS = tuple(SUBSET_LABELS)


def daily_counts(articles: DataFrame) -> DataFrame:
    """Return the article count ``n`` per ``day`` and ``subset``."""
    day = utc_date("event_time_utc").alias("day")
    return (
        drop_null_event_times(articles)
        .groupBy(day, "subset")
        .agg(count("*").alias("n"))
    )


def _pivot_by_subset(
    counts: DataFrame, group_key: str, subsets: Sequence[str]
) -> DataFrame:
    return counts.groupBy(group_key).agg(
        *[
            F.sum(when(col("subset") == subset, col("n")).otherwise(0)).alias(subset)
            for subset in subsets
        ]
    )


def daily_pivot(
    daily_df: DataFrame, subsets: Sequence[str] = LISTED_SUBSETS
) -> DataFrame:
    """Pivot to a row per day and a column per listed subset. Days with only others get zeros."""
    return _pivot_by_subset(daily_df, "day", subsets)


def weekly_pivot(
    daily_df: DataFrame, subsets: Sequence[str] = LISTED_SUBSETS
) -> DataFrame:
    """Pivot like ``daily_pivot`` per Monday-to-Sunday week, zero-filling gaps between weeks."""
    weekly_df = _pivot_by_subset(
        daily_df.withColumn("week", week_end("day")), "week", subsets
    )
    days_to_next = datediff(lead("week").over(Window.orderBy("week")), "week")
    return (
        weekly_df.withColumn("last_offset", coalesce(days_to_next - 7, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "last_offset", lit(7))))
        .select(
            date_add("week", "offset").alias("week_end"),
            *[
                when(col("offset") == 0, col(f"`{subset}`")).otherwise(0).alias(subset)
                for subset in subsets
            ],
        )
    )


def stack_weekly_counts(
    daily_df: DataFrame, labels: Mapping[str, str] = SUBSET_LABELS
) -> DataFrame:
    """Compute ``bottom`` and ``top`` per week and labelled subset for a stacked bar chart.

    Subsets are stacked in the order of ``labels``. Subsets with no articles at all are omitted.
    """
    bars, bottom = [], lit(0).cast("long")
    for subset, label in labels.items():
        n = col(f"`{subset}`")
        bars.append(
            struct(
                lit(subset).alias("subset"),
                lit(label).alias("label"),
                n.alias("n"),
                bottom.alias("bottom"),
                (bottom + n).alias("top"),
                F.sum(n).over(Window.partitionBy()).alias("all_weeks"),
            )
        )
        bottom = bottom + n
    return (
        weekly_pivot(daily_df, list(labels))
        .select("week_end", array(*bars).alias("bars"))
        .select("week_end", inline("bars"))
        .where(col("all_weeks") > 0)
        .drop("all_weeks")
    )


def find_outages(daily_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each subset's gaps of at least ``min_days`` days between two days with articles."""
    next_day = lead("day").over(Window.partitionBy("subset").orderBy("day"))
    return daily_df.select(
        "subset",
        date_add("day", 1).alias("first_day"),
        date_sub(next_day, 1).alias("last_day"),
        (datediff(next_day, "day") - 1).alias("day_count"),
    ).where(col("day_count") >= min_days)


def volume_spikes(
    daily_df: DataFrame, baseline_days: int = 28, factor: int = 3, min_articles: int = 5
) -> DataFrame:
    """Flag spikes in daily counts against the subset's trailing mean, counting empty days as 0."""
    baseline_window = (
        Window.partitionBy("subset")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    n = col("n")
    trailing_sum = coalesce(F.sum("n").over(baseline_window), lit(0))
    return daily_df.select(
        "subset",
        "day",
        "n",
        (trailing_sum / baseline_days).alias("baseline"),
        ((n >= min_articles) & (n * baseline_days > factor * trailing_sum)).alias(
            "is_spike"
        ),
    )
