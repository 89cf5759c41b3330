"""Transform incoming feed rows into articles. Only ``find_already_stored_ids`` shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    to_json,
    unhex,
    when,
    xxhash64,
)

from session_signals.config import (
    DEFAULT_CLEANING_CONFIG,
    STUDY_WINDOW,
    Cleaning,
    StudyWindow,
)
from session_signals.functions import metadata
from session_signals.functions.evaluation import evaluate_once
from session_signals.functions.text import normalize_text
from session_signals.functions.times import parse_timestamp
from session_signals.operators.skew import (
    fits_broadcast,
    join_lookup,
    with_running_totals,
)
from session_signals.sources.scratch import materialize

ACCEPTED = "accepted"
INVALID_TIME = "invalid_time"
OUTSIDE_WINDOW = "outside_window"

_HOT_KEY_MIN_COPIES = 10_000


def with_event_times(
    feed_df: DataFrame,
    window: StudyWindow = STUDY_WINDOW,
    cleaning: Cleaning = DEFAULT_CLEANING_CONFIG,
    force_date: Column | None = None,
) -> DataFrame:
    """Add ``metadata``, ``time_field``, ``event_time_utc`` and ``status`` to feed rows.

    The supplier's ``date_trading`` takes precedence over ``date`` whenever it is populated. If it
    is malformed, the time is invalid: falling back could assign the article to the wrong session.
    Rows matching the ``force_date`` condition always use ``date``.
    """
    trading_date = metadata.member("date_trading")
    use_trading_date = metadata.is_truthy(trading_date)
    if force_date is not None:
        use_trading_date &= ~force_date
    time_field = when(use_trading_date, "date_trading").otherwise("date")
    time_text = when(col("time_field") == "date", col("date")).otherwise(
        metadata.json_string(trading_date)
    )
    event_time = col("event_time_utc")
    status = (
        when(event_time.isNull(), INVALID_TIME)
        .when(event_time.between(window.first_instant, window.last_instant), ACCEPTED)
        .otherwise(OUTSIDE_WINDOW)
    )
    return (
        metadata.with_metadata(feed_df, ("date_trading", *cleaning.source_members))
        .withColumn("time_field", time_field)
        .withColumn("time_text", time_text)
        .withColumn("event_time_utc", evaluate_once(parse_timestamp(col("time_text"))))
        .withColumn("status", status)
        .drop("time_text")
    )


def status_count_aggs() -> list[Column]:
    """Return aggregates that count the rows of ``with_event_times`` in total and by status."""
    status = col("status")
    return [
        count(status).alias("rows_read"),
        count_if(status == ACCEPTED).alias("rows_inserted"),
        count_if(status == INVALID_TIME).alias("skipped_invalid"),
        count_if(status == OUTSIDE_WINDOW).alias("skipped_outside"),
    ]


def select_accepted_articles(
    timestamped_df: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING_CONFIG
) -> DataFrame:
    """Return accepted ``with_event_times`` rows with the raw table's columns, duplicates kept."""
    accepted = timestamped_df.where(col("status") == ACCEPTED)
    articles = metadata.with_sources(accepted, cleaning.source_members).drop("metadata")
    text = normalize_text(col("text"), cleaning.max_text_chars)
    return articles.withColumns({"date_utc": col("date"), "text": text})


def select_rejected_rows(
    feed_df: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the feed rows that a load skips, unchanged, each with its rejection ``reason``."""
    is_invalid = col("status") == INVALID_TIME
    reason = (
        when(is_invalid & (col("time_field") == "date_trading"), "bad_date_trading")
        .when(is_invalid & (coalesce("date", lit("")) == ""), "missing_date")
        .when(is_invalid, "bad_date")
        .when(col("event_time_utc") < window.first_instant, "before_window")
        .otherwise("after_window")
    )
    return (
        with_event_times(feed_df, window)
        .where(col("status") != ACCEPTED)
        .select(*feed_df.columns, reason.alias("reason"))
    )


def find_already_stored_ids(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the ``raw_id`` of the first n incoming copies of each article already stored n times.

    Articles are compared by a SHA-256 digest of date, text and metadata, so no text is shuffled.
    For a small batch, a broadcast semi-join on a much cheaper 64-bit hash first filters out the
    stored articles that cannot match, so SHA-256 is computed only for the rest.
    """
    content_cols = "date_utc", coalesce("text", lit("")), "extra_fields"
    digest = unhex(sha2(to_json(array(*content_cols)), 256)).alias("digest")
    fast_hash = xxhash64(*content_cols)
    hashed = materialize(incoming_df.select(digest, "raw_id", fast_hash.alias("tag")))
    if fits_broadcast(incoming_hashes := hashed.select("tag")):
        stored_df = stored_df.join(
            broadcast(incoming_hashes.distinct()), fast_hash == col("tag"), "left_semi"
        )
    incoming_digests = hashed.select("digest", "raw_id", lit(1).alias("copies"))
    stored_digests = stored_df.select(digest)

    is_stored = col("stored") > 0
    digest_counts = (
        incoming_digests.unionByName(stored_digests, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            count("raw_id").alias("delivered"),
            count_if(col("raw_id").isNull()).alias("stored"),
        )
        # Keep heavily duplicated articles even if new, so that the join treats them as hot keys.
        .where(col("delivered") > when(is_stored, 0).otherwise(_HOT_KEY_MIN_COPIES))
    )
    matched = join_lookup(
        incoming_digests, digest_counts, "digest", weight="delivered"
    ).where(is_stored)
    ranked = with_running_totals(matched, "digest", "raw_id", ["copies"])
    return ranked.where(col("running_copies") <= col("stored")).select("raw_id")
