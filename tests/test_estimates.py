"""Test that sketch and sample estimates stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from session_signals.operators import sketches
from session_signals.operators.relevance import KeywordGate
from session_signals.operators.sampling import estimate_backlog_sentiment, sample_ids
from session_signals.queries.publishers import (
    approx_distinct_sources,
    approx_score_quantiles,
)
from session_signals.queries.publishers_sql import EXACT_DISTINCT_SOURCES
from session_signals.queries.scoring import (
    approx_frequent_terms,
    estimate_backlog_labels,
)
from session_signals.queries.scoring_sql import EXACT_BACKLOG_TONE, EXACT_TERM_COUNTS
from session_signals.queries.tables import Tables
from tests.helpers import (
    CountingModel,
    create_raw_df,
    raw_row,
    collect_rows,
    create_scores_df,
    score_row,
    fetch_sql_rows,
)


@pytest.fixture(params=["sf0.1", "odd_tables", "empty_tables"])
def folder(request, data_dir):
    name = request.param
    return (
        f"{data_dir}/{name}" if name.startswith("sf") else request.getfixturevalue(name)
    )


def test_score_quantiles(spark, folder):
    scores = defaultdict(list)
    valid_sql = "SELECT source, sentiment_score AS x FROM news_scored WHERE NOT isnan(x) ORDER BY x"
    for source, score in fetch_sql_rows(valid_sql, folder):
        scores[source].append(score)
    estimates = collect_rows(approx_score_quantiles(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        source: len(source_scores) for source, source_scores in scores.items()
    }
    for source, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for percent, estimate in zip((5, 25, 50, 75, 95), quantiles, strict=True):
            low, high = (
                scores[source][math.ceil(count * (percent + d) / 100) - 1]
                for d in (-1, 1)
            )
            assert low <= estimate <= high


def test_distinct_sources(spark, far_zone, folder):
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(EXACT_DISTINCT_SOURCES, folder)}
    estimates = {
        row[:2]: row[2:] for row in collect_rows(approx_distinct_sources(spark, folder))
    }
    assert estimates.keys() == exact.keys()
    for key, (row_count, source_count) in exact.items():
        assert estimates[key][0] == row_count
        assert 1 <= estimates[key][1] == pytest.approx(source_count, rel=0.05, abs=2)


def test_source_sketches_merge_across_batches(spark):
    batches = [
        [raw_row(1, "", source="A"), raw_row(2, "", source="")],
        [raw_row(3, "", source="A")],
    ]
    first, second = (
        sketches.build_source_sketches(create_raw_df(spark, rows)) for rows in batches
    )
    assert sorted(
        collect_rows(sketches.estimate_distinct_sources(first.union(second)))
    ) == [("forum", period, 3, 2) for period in ("2024", "2024-01", "all")]


def check_frequent_terms(estimates, exact):
    remaining = {
        (label, token): (total, count) for label, token, total, count in estimates
    }
    assert len(remaining) == len(estimates)
    for label, token, total, count in exact:
        estimate = remaining.pop((label, token), None)
        if estimate is None:
            assert count < 0.02 * total
        else:
            assert count >= 0.015 * total
            assert estimate == (total, pytest.approx(count, abs=0.005 * total))
    assert not remaining


def test_frequent_terms(spark, folder):
    check_frequent_terms(
        collect_rows(approx_frequent_terms(spark, folder)),
        fetch_sql_rows(EXACT_TERM_COUNTS, folder),
    )


def test_frequent_terms_with_high_cardinality_vocabulary(spark):
    def to_word(number):
        return str(number).translate(str.maketrans("0123456789", "abcdefghij"))

    texts = [
        f"{to_word(n)} x{to_word(n % 50)} y{to_word(n % 70)}" for n in range(70_000)
    ]
    raw_df = create_raw_df(spark, [raw_row(n, text) for n, text in enumerate(texts)])
    scores_df = create_scores_df(spark, [score_row(n, 0.0) for n in range(len(texts))])
    counts = Counter(token for text in texts for token in text.split())
    exact = [("neutral", token, len(texts), count) for token, count in counts.items()]
    check_frequent_terms(
        collect_rows(sketches.find_frequent_terms(raw_df, scores_df)), exact
    )


def test_frequent_terms_are_exact_with_near_zero_max_error(spark, odd_tables):
    tables = Tables(spark, odd_tables)
    actual = collect_rows(
        sketches.find_frequent_terms(tables.raw(), tables.scores(), max_error=1e-9)
    )
    exact = fetch_sql_rows(EXACT_TERM_COUNTS, odd_tables)
    assert sorted(actual) == sorted(row for row in exact if row[3] / row[2] >= 0.02)


def test_backlog_estimates_are_within_tolerance(spark, folder):
    exact = {row[0]: row[1:] for row in fetch_sql_rows(EXACT_BACKLOG_TONE, folder)}
    estimates = collect_rows(estimate_backlog_labels(spark, folder))
    assert {row[0] for row in estimates} == exact.keys()
    for subset, backlog_count, sample_count, *metrics in estimates:
        assert (backlog_count, sample_count) == (
            exact[subset][0],
            min(backlog_count, 3000),
        )
        tolerances = (0.05, 0.05, 0.08) if sample_count < backlog_count else (1e-9,) * 3
        for actual, expected, tolerance in zip(
            metrics, exact[subset][1:], tolerances, strict=True
        ):
            assert actual == pytest.approx(expected, abs=tolerance)


def test_only_sampled_rows_are_classified(spark, odd_tables):
    tables = Tables(spark, odd_tables)
    counting_model = CountingModel(spark)
    estimates_df = estimate_backlog_sentiment(
        tables.raw(), tables.scores(), KeywordGate(), counting_model.model.load(), 5
    )
    sample_counts = [
        count for count, _ in collect_rows(estimates_df, "sample_count", "score_mean")
    ]
    assert set(sample_counts) == {5} and counting_model.texts == sum(sample_counts)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000).select(
        col("id").alias("raw_id"), lit("forum").alias("subset")
    )
    counts_df = df.groupBy("subset").count()
    first, second = (
        sorted(collect_rows(sample_ids(df.repartition(n), counts_df, 2000, 0)))
        for n in (1, 7)
    )
    assert first == second and len(set(first)) == 2000
    assert all(
        330 < count < 470
        for count in Counter(raw_id // 10_000 for (raw_id,) in first).values()
    )
