"""Audit reports on incoming feeds and on the raw table that they are loaded into."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    inline,
    length,
    lit,
    map_keys,
    map_values,
    reverse,
    size,
    struct,
    substring,
    transform,
    year,
)

from session_signals.config import MAX_TEXT_CHARS, STUDY_WINDOW, StudyWindow
from session_signals.functions import metadata
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.evaluation import evaluate_once
from session_signals.functions.text import collapse_whitespace
from session_signals.functions.times import parse_timestamp, utc_date
from session_signals.operators.ingest import status_count_aggs, with_event_times
from session_signals.schemas import LONG, STRING, schema
from session_signals.sources.lookups import create_local_df


def feed_row_counts(feed_df: DataFrame, feed_names: Iterable[str]) -> DataFrame:
    """Count rows per feed and in ``total`` without reading any column. Empty feeds report 0."""
    zero_counts = create_local_df(
        feed_df.sparkSession,
        [(name, 0) for name in feed_names],
        schema(feed=STRING, count=LONG),
    )
    counts = feed_df.groupBy("feed").count().unionByName(zero_counts)
    return (
        counts.rollup("feed")
        .agg(F.sum("count").alias("row_count"))
        .fillna({"feed": "total"})
    )


def source_resolution(feed_df: DataFrame) -> DataFrame:
    """Count rows per feed, subset, publisher and the metadata key the publisher was read from."""
    return (
        metadata.with_sources(metadata.with_metadata(feed_df, metadata.SOURCE_KEYS))
        .groupBy("feed", "subset", "source", "source_key")
        .agg(count("*").alias("row_count"))
    )


def preview_cleaned_texts(
    feed_df: DataFrame, max_chars: int = MAX_TEXT_CHARS
) -> DataFrame:
    """Return each text as it would be stored, with its untruncated length and a truncation flag."""
    return feed_df.withColumn("text", collapse_whitespace(col("text"))).select(
        "feed",
        "date",
        substring("text", 1, max_chars).alias("text"),
        length("text").cast("long").alias("clean_length"),
        (length("text") > max_chars).alias("truncated"),
    )


def ingest_audit(
    feed_df: DataFrame, stored_df: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Return one row of reconciliation counts for appending the feed to the stored articles."""
    statuses = with_event_times(feed_df, window).select("status")
    stored_flags = stored_df.select(lit(True).alias("is_stored"))
    return (
        statuses.unionByName(stored_flags, allowMissingColumns=True)
        .agg(*status_count_aggs(), count("is_stored").alias("already_stored"))
        .select(
            "rows_read",
            "rows_inserted",
            "skipped_invalid",
            "skipped_outside",
            (col("skipped_invalid") + col("skipped_outside")).alias("rows_skipped"),
            "already_stored",
            (col("already_stored") + col("rows_inserted")).alias("total_stored"),
        )
    )


def metadata_profile(feed_df: DataFrame) -> DataFrame:
    """Count rows per feed, metadata member and JSON type.

    A row without a parseable JSON object counts once, under an empty member of type ``unreadable``.
    """
    names, values = col("names"), col("values")

    def build_member_struct(name: Column, json_type: Column) -> Column:
        return struct(name.alias("member"), json_type.alias("json_type"))

    def describe_last_occurrence(name: Column) -> Column:
        value = element_at(values, array_position(names, name).cast("int"))
        return build_member_struct(name, metadata.json_type(value))

    members = coalesce(
        transform(array_distinct(names), describe_last_occurrence),
        array(build_member_struct(lit(""), lit("unreadable"))),
    )
    feed_counts = feed_df.groupBy("feed").agg(count("*").alias("feed_rows"))
    return (
        metadata.with_metadata(feed_df)
        .select(
            "feed",
            reverse(map_keys("metadata")).alias("names"),
            reverse(map_values("metadata")).alias("values"),
        )
        .select("feed", inline(members))
        .groupBy("feed", "member", "json_type")
        .agg(count("*").alias("row_count"))
        # Safe to broadcast: one row per configured feed.
        .join(broadcast(feed_counts), "feed")
        .withColumn("share", col("row_count") / col("feed_rows"))
        .drop("feed_rows")
    )


def _count_and_date_range_aggs() -> list[Column]:
    day = utc_date("event_time_utc")
    return [
        count("*").alias("row_count"),
        F.min(day).alias("earliest_date"),
        F.max(day).alias("latest_date"),
    ]


def _distinct_years_agg() -> Column:
    return count_distinct(year(utc_date("event_time_utc"))).alias("num_years")


def subset_summary(raw: DataFrame) -> DataFrame:
    """Return the article count, date range and distinct year count per subset, sorted by subset."""
    return (
        raw.groupBy("subset")
        .agg(*_count_and_date_range_aggs(), _distinct_years_agg())
        .orderBy("subset")
    )


def _merged_count_and_date_range_aggs() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.min("earliest_date").alias("earliest_date"),
        F.max("latest_date").alias("latest_date"),
    ]


def year_counts(raw: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Merge article counts and date ranges per subset and UTC year into a previous result."""
    day = utc_date("event_time_utc")
    combined = previous_counts.union(raw.select("subset", year(day), lit(1), day, day))
    return combined.groupBy("subset", "event_year").agg(
        *_merged_count_and_date_range_aggs()
    )


def summarize_year_counts(counts: DataFrame) -> DataFrame:
    """Roll up ``year_counts`` to an unsorted ``subset_summary`` with totals under a null subset."""
    num_years = size(collect_set("event_year")).cast("long").alias("num_years")
    return counts.rollup("subset").agg(*_merged_count_and_date_range_aggs(), num_years)


def corpus_summary(raw: DataFrame) -> DataFrame:
    """Return one row with the row count and date range of the raw table, even if it is empty."""
    return raw.agg(*_count_and_date_range_aggs())


def trading_date_shifts(raw: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Count articles per subset by how many sessions the supplier's trading date shifted them.

    A negative ``shift`` indicates look-ahead bias: the article is assigned to a session that closed
    before it was published.
    """
    session_pairs = (
        raw.where(col("event_time_utc").isNotNull())
        .withColumn("published", evaluate_once(parse_timestamp(col("date_utc"))))
        .where(col("published").isNotNull())
        .groupBy(
            "subset",
            calendar.session("published").alias("published_session"),
            calendar.session().alias("session"),
        )
        .count()
    )
    shift = calendar.sessions_between("published_session", "session")
    return session_pairs.groupBy("subset", shift.alias("shift")).agg(
        F.sum("count").alias("row_count")
    )
