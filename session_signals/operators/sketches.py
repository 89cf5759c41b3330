"""Approximate aggregations with bounded memory and documented error bounds."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from session_signals.functions.labels import label_class, score_or_null
from session_signals.functions.text import distinct_words
from session_signals.functions.times import utc_date
from session_signals.operators.normalization import drop_null_event_times
from session_signals.operators.skew import join_by_id
from session_signals.schemas import DATE, LONG, STRING, schema
from session_signals.sources.scratch import materialize

SOURCE_SKETCHES_SCHEMA = schema(
    subset=STRING, month_start=DATE, row_count=LONG, sources=BinaryType()
)

# 2^14 registers give a HyperLogLog a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def score_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.002,
) -> DataFrame:
    """Count each source's valid scores and approximate their quantiles to within ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        "sentiment_score", probabilities, math.ceil(1 / rank_error)
    )
    return (
        scores.where(score_or_null().isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("score_count"),
            *[
                quantiles[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def build_source_sketches(articles: DataFrame) -> DataFrame:
    """Count articles and build a mergeable HLL sketch of sources per subset and UTC month."""
    month = trunc(utc_date("event_time_utc"), "month").alias("month_start")
    # Hash source names first because the sketch would ignore an empty string.
    return (
        drop_null_event_times(articles)
        .groupBy("subset", month)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("source"), _HLL_REGISTER_BITS).alias("sources"),
        )
    )


def estimate_distinct_sources(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct sources per subset and period (month, year, ``all``)."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("subset", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("source_estimate"),
        )
    )


def find_frequent_terms(
    raw: DataFrame,
    scores: DataFrame,
    min_support: float = 0.02,
    max_error: float = 0.005,
) -> DataFrame:
    """Find the words that occur in at least ``min_support`` of each label's articles.

    Uses single-pass lossy counting. Each batch prunes words with a document frequency of at most
    ``max_error``, so a count is never overestimated, and is underestimated by at most that fraction
    of the label's articles. Words within that error of ``min_support`` may also be returned.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                word_lists = batch["words"].filter(pc.equal(batch["label"], label))
                counts = word_lists.flatten().value_counts()
                frequent = counts.filter(
                    pc.greater(counts.field("counts"), max_error * len(word_lists))
                )
                # A null token is the sentinel for the label's article count.
                frequent = pa.concat_arrays(
                    [frequent, pa.array([(None, len(word_lists))], frequent.type)]
                )
                columns = [pa.repeat(label, len(frequent)), *frequent.flatten()]
                yield pa.record_batch(columns, ["label", "token", "count"])

    labels = materialize(
        scores.select("raw_id", label_class("sentiment_label").alias("label"))
    )
    term_counts = materialize(
        join_by_id(raw.select("raw_id", "text"), labels)
        .select("label", distinct_words(col("text")).alias("words"))
        .mapInArrow(count_terms, "label string, token string, count long")
        .groupBy("label", "token")
        .agg(F.sum("count").alias("count"))
    )
    is_total = col("token").isNull()
    # The totals are small enough to broadcast: one row for each of the three labels.
    totals = broadcast(
        term_counts.where(is_total).select("label", col("count").alias("label_rows"))
    )
    return (
        term_counts.where(~is_total)
        .join(totals, "label")
        .where(col("count") / col("label_rows") >= min_support - max_error)
        .select("label", "token", "label_rows", col("count").alias("article_estimate"))
    )
