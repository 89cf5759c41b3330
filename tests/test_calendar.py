from collections import Counter
from datetime import date

import pytest

from session_signals.functions.calendar import TradingCalendar
from session_signals.operators.features import assign_sessions
from session_signals.queries.tables import Tables
from session_signals.schemas import DATE, schema
from session_signals.sources.lookups import collect_bounded, create_local_df
from tests.helpers import collect_rows, create_scores_df, score_row, utc

NYSE = TradingCalendar.nyse(2008, 2026)


def test_holiday_rules_match_closures_table(spark, data_dir):
    assert Tables(spark, f"{data_dir}/sf0.001").calendar() == NYSE


def test_sessions_per_year(spark):
    sessions = collect_rows(NYSE.sessions(spark, date(2010, 1, 1), date(2025, 12, 31)))
    overrides = {
        2012: 250,
        2017: 251,
        2018: 251,
        2020: 253,
        2022: 251,
        2023: 250,
        2025: 250,
    }
    expected = dict.fromkeys(range(2010, 2026), 252) | overrides
    assert Counter(day.year for (day,) in sessions) == expected


def test_assigns_timestamps_to_trading_sessions(spark, far_zone):
    expected = {
        "2024-01-02T20:59:59.999999": "2024-01-02",  # just before market close
        "2024-01-02T21:00:00": "2024-01-03",  # exactly at market close
        "2024-01-03T00:00:00": "2024-01-03",  # date-only value (midnight UTC)
        "2024-01-12T21:00:00": "2024-01-16",  # weekend followed by a holiday
        "2024-03-08T20:30:00": "2024-03-08",  # standard time
        "2024-03-11T20:00:00": "2024-03-12",  # daylight saving time
        "2024-03-28T20:00:00": "2024-04-01",  # Good Friday
        "2024-11-29T19:00:00": "2024-11-29",  # early close is ignored
        "2012-10-29T14:00:00": "2012-10-31",  # unscheduled closure
        "2021-12-31T15:00:00": "2021-12-31",  # New Year's Day on a Saturday is not observed
        "2025-12-31T21:00:00": "2026-01-02",  # after the study window
        "1969-12-27T12:00:00": "1969-12-29",  # before the Unix epoch
        "2077-01-02T12:00:00": "2077-01-04",  # after the last known closure
    }
    scores_df = create_scores_df(
        spark, [score_row(0, 0.0, time) for time in [*expected, None]]
    )
    assert dict(
        collect_rows(assign_sessions(scores_df, NYSE), "event_time_utc", "session")
    ) == {utc(time): date.fromisoformat(session) for time, session in expected.items()}


def test_sessions_between_is_inverse_of_step(spark):
    start = date(2012, 10, 26)
    offsets = [-700, -5, -1, 0, 1, 2, 40, 3000]
    pairs = [(start, NYSE.step(start, offset)) for offset in offsets]
    pairs_df = create_local_df(spark, pairs, schema(start=DATE, end=DATE))
    assert [
        row[0] for row in collect_rows(pairs_df, NYSE.sessions_between("start", "end"))
    ] == offsets


def test_collect_bounded_rejects_oversized_lookup(spark):
    with pytest.raises(ValueError, match="at most 3 closures"):
        collect_bounded(spark.range(4), 3, "closures")
