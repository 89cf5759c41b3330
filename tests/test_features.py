"""Test features and coverage against hand-computed results on small datasets."""

import csv
import math
import statistics
from datetime import date

import pytest

from session_signals.config import SUBSET_LABELS
from session_signals.functions.calendar import TradingCalendar
from session_signals.operators import coverage
from session_signals.operators.features import daily_features, point_in_time_features
from session_signals.plans.features import (
    REVISED_FEATURES_SCHEMA,
    export_features,
    upsert_features,
)
from session_signals.queries.coverage import daily_coverage
from session_signals.queries.ingest import subset_summary
from session_signals.schemas import DATE, LONG, STRING, schema
from session_signals.sources.lookups import create_local_df
from session_signals.sources.parquet_table import ParquetTable
from tests.helpers import (
    NAN,
    assert_same_rows,
    collect_rows,
    create_scores_df,
    score_row,
)

NYSE = TradingCalendar.nyse(2023, 2026)
SQRT_HALF = math.sqrt(0.5)

# B has zero variance and C has one row. A's last row is after the window but affects its baseline.
SCORES = [
    score_row(1, 0.8, "2024-01-02T15:00", "A"),
    score_row(2, 0.0, "2024-01-03T15:00", "A"),
    score_row(3, -0.8, "2026-01-02T15:00", "A"),
    score_row(4, 0.5, "2024-01-02T15:00", "B"),
    score_row(5, 0.5, "2024-01-16T15:00", "B"),
    score_row(6, -0.9, "2024-01-03T15:00", "C"),
    score_row(7, 0.6, "2024-01-03T15:00", "D"),
    score_row(8, -0.6, "2024-04-01T15:00", "D"),
    score_row(9, 1.0, None, "D"),
    score_row(10, NAN, "2024-01-16T15:00", "D"),
]

EXPECTED_FEATURES = [
    (date(2024, 1, 2), 2, 0.5, SQRT_HALF, 1.0),
    (date(2024, 1, 3), 3, SQRT_HALF / 3, math.sqrt(1 / 6), SQRT_HALF),
    (date(2024, 1, 16), 2, 0.0, 0.0, 0.0),
    (date(2024, 4, 1), 1, -SQRT_HALF, 0.0, -SQRT_HALF),
]


def test_daily_features(spark):
    assert_same_rows(
        collect_rows(daily_features(create_scores_df(spark, SCORES), NYSE)),
        EXPECTED_FEATURES,
    )


def test_daily_features_are_numerically_stable_with_tiny_variance(spark):
    values = [0.9 + step * 1e-7 for step in (0, 1, 3, 8)]
    rows = [
        score_row(n, value, f"2024-01-0{2 + n // 2}T15:00")
        for n, value in enumerate(values)
    ]
    z = [
        (value - statistics.mean(values)) / statistics.stdev(values) for value in values
    ]
    features = collect_rows(
        daily_features(create_scores_df(spark, rows), NYSE),
        "session",
        "sent_std",
        "sent_sum",
    )
    assert_same_rows(
        features,
        [
            (date(2024, 1, 2), statistics.stdev(z[:2]), sum(z[:2])),
            (date(2024, 1, 3), statistics.stdev(z[2:]), sum(z[2:])),
        ],
    )


def test_point_in_time_features_ignore_later_sessions(spark):
    future_rows = [score_row(99, 1.0, "2024-06-03T15:00", "A")]
    before = collect_rows(point_in_time_features(create_scores_df(spark, SCORES), NYSE))
    after = collect_rows(
        point_in_time_features(create_scores_df(spark, SCORES + future_rows), NYSE)
    )
    assert_same_rows([row for row in after if row[0] < date(2024, 6, 3)], before)


def test_export_overwrites_single_sorted_file_and_preserves_siblings(spark, tmp_path):
    target = tmp_path / "daily [1].csv"
    sibling = tmp_path / "notes.txt"
    target.write_text("an earlier export")
    sibling.write_text("keep me")
    for _ in range(2):
        exported_df = export_features(
            create_scores_df(spark, SCORES).repartition(4), NYSE, str(target)
        )
    header, *lines = csv.reader(target.read_text().splitlines())
    assert header == ["session", "news_count", "sent_mean", "sent_std", "sent_sum"]
    assert [line[0] for line in lines] == [str(row[0]) for row in EXPECTED_FEATURES]
    assert_same_rows(collect_rows(exported_df), EXPECTED_FEATURES)
    assert {path for path in tmp_path.iterdir() if path.suffix != ".crc"} == {
        target,
        sibling,
    }


def test_export_raises_when_no_score_has_event_time(spark, tmp_path):
    with pytest.raises(ValueError, match="no score has an event time"):
        export_features(
            create_scores_df(spark, [score_row(1, 0.5, None)]),
            NYSE,
            str(tmp_path / "f.csv"),
        )


def test_upsert_features_is_idempotent(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), REVISED_FEATURES_SCHEMA)
    upsert_features(daily_features(create_scores_df(spark, SCORES[:2]), NYSE), table)
    previous_values = [(1, SQRT_HALF), (1, -SQRT_HALF), (None, None), (None, None)]
    for _ in range(2):
        upsert_features(daily_features(create_scores_df(spark, SCORES), NYSE), table)
        assert_same_rows(
            collect_rows(table.read()),
            [a + b for a, b in zip(EXPECTED_FEATURES, previous_values)],
        )


def test_weekly_counts_fill_gaps_and_unknown_subsets_extend_date_range(spark):
    headlines, _, forum = SUBSET_LABELS
    daily_counts = [(1, headlines, 2), (7, forum, 4), (8, forum, 3), (29, "unknown", 5)]
    daily_df = create_local_df(
        spark,
        [(date(2024, 1, day), subset, n) for day, subset, n in daily_counts],
        schema(day=DATE, subset=STRING, n=LONG),
    )
    assert sorted(collect_rows(coverage.weekly_pivot(daily_df))) == [
        (date(2024, 1, 7), 2, 0, 4),
        (date(2024, 1, 14), 0, 0, 3),
        (date(2024, 1, 21), 0, 0, 0),
        (date(2024, 1, 28), 0, 0, 0),
        (date(2024, 2, 4), 0, 0, 0),
    ]
    bars = collect_rows(
        coverage.stack_weekly_counts(daily_df), "week_end", "bottom", "top", "subset"
    )
    assert len(bars) == 10
    assert sorted(bars)[:2] == [
        (date(2024, 1, 7), 0, 2, headlines),
        (date(2024, 1, 7), 2, 6, forum),
    ]


@pytest.mark.parametrize("query", [subset_summary, daily_coverage])
def test_reports_are_sorted(spark, odd_tables, as_if_large, query):
    keys = [row[0] for row in collect_rows(query(spark, odd_tables))]
    assert keys == sorted(keys)
