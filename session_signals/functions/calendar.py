"""Trading calendar that maps timestamps to trading sessions."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    from_json,
    from_utc_timestamp,
    lit,
    map_from_arrays,
    pmod,
    size,
    try_element_at,
    unix_date,
    when,
)

from session_signals.config import StudyWindow
from session_signals.functions.holidays import (
    FIRST_KNOWN_YEAR,
    nyse_early_closes,
    nyse_holidays,
)
from session_signals.functions.times import SECONDS_PER_DAY, epoch_day
from session_signals.sources.lookups import collect_bounded

MAX_CLOSURES = 20_000

_EPOCH = date(1970, 1, 1)
_SATURDAY, _SUNDAY = 5, 6


def _to_epoch_day(day: date) -> int:
    return (day - _EPOCH).days


def _epoch_days_literal(days: Iterable[date]) -> Column:
    """Build a constant array of epoch days, passed to Spark as a single literal."""
    return from_json(
        lit(json.dumps([_to_epoch_day(day) for day in days])), "array<int>"
    )


def _seconds_to_midnight(cutoff: time) -> int:
    return SECONDS_PER_DAY - (cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second)


@dataclass(frozen=True)
class TradingCalendar:
    """Exchange calendar in which every non-holiday weekday is a trading session.

    Sessions are assigned with plain column expressions that work for any date, so no join is
    needed and no rows are dropped for falling outside a precomputed date range.
    """

    holidays: frozenset[date] = frozenset()
    early_closes: frozenset[date] = frozenset()
    zone: str = "America/New_York"
    opening: time = time(9, 30)
    close: time = time(16)
    early_close: time = time(13)

    @classmethod
    def from_closures(cls, closures_df: DataFrame) -> Self:
        """Build a calendar from a table with ``closure_date`` and ``full_day`` columns."""
        dates_df = closures_df.select("closure_date", "full_day")
        rows = collect_bounded(dates_df, MAX_CLOSURES, "closures")
        return cls(
            holidays=frozenset(day for day, full_day in rows if full_day),
            early_closes=frozenset(day for day, full_day in rows if not full_day),
        )

    @classmethod
    def nyse(cls, first_year: int, last_year: int) -> Self:
        """Build the NYSE calendar for an inclusive range of years from its holiday rules."""
        years = range(first_year, last_year + 1)
        return cls(
            holidays=frozenset(day for year in years for day in nyse_holidays(year)),
            early_closes=frozenset(
                day for year in years for day in nyse_early_closes(year)
            ),
        )

    @classmethod
    def for_window(
        cls, window: StudyWindow, closures_df: DataFrame | None = None
    ) -> Self:
        """Build a calendar from ``closures_df`` if given, otherwise from the NYSE holiday rules.

        The calendar must cover the whole window. A closures table is assumed to cover every year
        from its first closure to its last.
        """
        first_year = window.first_day.year
        last_year = window.last_day.year
        if closures_df is None:
            if first_year < FIRST_KNOWN_YEAR:
                raise ValueError(
                    f"closures before {FIRST_KNOWN_YEAR} are unknown; supply a table"
                )
            return cls.nyse(first_year - 1, last_year + 1)
        calendar = cls.from_closures(closures_df)
        years = [day.year for day in calendar.holidays | calendar.early_closes]
        if not years or first_year < min(years) or last_year > max(years):
            raise ValueError(
                f"the table of closures does not cover the window {window}"
            )
        return calendar

    def step(self, day: date, num_sessions: int) -> date:
        """Return the date ``num_sessions`` sessions after ``day``, or before it if negative."""
        direction = timedelta(days=1 if num_sessions > 0 else -1)
        for _ in range(abs(num_sessions)):
            day += direction
            while day.weekday() >= _SATURDAY or day in self.holidays:
                day += direction
        return day

    def cutoff_day(self, timestamp_col: str, cutoff: time | None = None) -> Column:
        """Return the exchange-local date, plus one day at or after the cutoff (default: close)."""
        shift_seconds = _seconds_to_midnight(cutoff or self.close)
        return date_from_unix_date(
            epoch_day(from_utc_timestamp(timestamp_col, self.zone), shift_seconds)
        )

    def actual_cutoff_day(self, timestamp_col: str) -> Column:
        """Like ``cutoff_day``, but use the early close time as the cutoff on early-close days."""
        local_ts = from_utc_timestamp(timestamp_col, self.zone)
        closes_early = array_contains(
            _epoch_days_literal(sorted(self.early_closes)), epoch_day(local_ts)
        )
        shift_seconds = when(
            closes_early, _seconds_to_midnight(self.early_close)
        ).otherwise(_seconds_to_midnight(self.close))
        return date_from_unix_date(epoch_day(local_ts, shift_seconds))

    def session_from(self, day: Column) -> Column:
        """Return the first session on or after ``day``."""
        unix_day = unix_date(day)
        weekday = pmod(unix_day + _EPOCH.weekday(), lit(7))
        workday = unix_day + when(weekday == _SATURDAY, 2).when(
            weekday == _SUNDAY, 1
        ).otherwise(0)
        holidays = sorted(self.holidays)
        next_session_by_holiday = map_from_arrays(
            _epoch_days_literal(holidays),
            _epoch_days_literal(self.step(holiday, 1) for holiday in holidays),
        )
        return date_from_unix_date(
            coalesce(try_element_at(next_session_by_holiday, workday), workday)
        )

    def session(self, timestamp_col: str = "event_time_utc") -> Column:
        """Return the first session whose regular close is after the timestamp."""
        return self.session_from(self.cutoff_day(timestamp_col))

    def phase(self, timestamp_col: str = "event_time_utc") -> Column:
        """Return closed_day, before_open, trading_hours or after_close, respecting early closes."""
        local_day = date_from_unix_date(
            epoch_day(from_utc_timestamp(timestamp_col, self.zone))
        )
        return (
            when(self.session_from(local_day) > local_day, "closed_day")
            .when(self.actual_cutoff_day(timestamp_col) > local_day, "after_close")
            .when(
                self.cutoff_day(timestamp_col, self.opening) > local_day,
                "trading_hours",
            )
            .otherwise("before_open")
        )

    def sessions_between(self, start_col: str, end_col: str) -> Column:
        """Return the signed number of sessions from start to end. Both must be session dates."""
        weekday_holidays = _epoch_days_literal(
            sorted(day for day in self.holidays if day.weekday() < _SATURDAY)
        )

        def session_index(session_col: str) -> Column:
            unix_day = unix_date(session_col)
            weeks = floor((unix_day + _EPOCH.weekday()) / 7)
            holidays_before = size(
                F.filter(weekday_holidays, lambda holiday: holiday < unix_day)
            )
            return unix_day - 2 * weeks - holidays_before

        distance = (session_index(end_col) - session_index(start_col)).cast("int")
        return when(col(start_col) == col(end_col), 0).otherwise(distance)

    def days(self, spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
        """Return one row per calendar day: ``day``, ``is_session`` and its assigned ``session``."""
        epoch_days_df = spark.range(
            _to_epoch_day(first_day), _to_epoch_day(last_day) + 1, numPartitions=1
        )
        day = date_from_unix_date(col("id").cast("int"))
        session = self.session_from(day)
        return epoch_days_df.select(
            day.alias("day"),
            (session == day).alias("is_session"),
            session.alias("session"),
        )

    def sessions(
        self, spark: SparkSession, first_day: date, last_day: date
    ) -> DataFrame:
        """Return one row per ``session`` from ``first_day`` to ``last_day``, inclusive."""
        return (
            self.days(spark, first_day, last_day).where("is_session").select("session")
        )
