"""The New York Stock Exchange's published holiday rules, for users without a closures table."""

from datetime import date, timedelta

from dateutil.easter import easter
from dateutil.relativedelta import FR, MO, SA, SU, TH, relativedelta

FIRST_KNOWN_YEAR = 2007

# One-off closures since FIRST_KNOWN_YEAR: national days of mourning and a hurricane.
UNSCHEDULED_CLOSURES = (
    date(2007, 1, 2),
    date(2012, 10, 29),
    date(2012, 10, 30),
    date(2018, 12, 5),
    date(2025, 1, 9),
)

_FIRST_JUNETEENTH = 2022


def _thanksgiving(year: int) -> date:
    return date(year, 11, 1) + relativedelta(weekday=TH(4))


def _observed_date(day: date) -> date:
    return day + timedelta(days={SA.weekday: -1, SU.weekday: 1}.get(day.weekday(), 0))


def nyse_holidays(year: int) -> set[date]:
    """Return the weekdays in ``year`` on which the exchange is closed."""
    fixed_holidays = [date(year, 1, 1), date(year, 7, 4), date(year, 12, 25)]
    if year >= _FIRST_JUNETEENTH:
        fixed_holidays.append(date(year, 6, 19))
    floating_holidays = [
        date(year, 1, 1) + relativedelta(weekday=MO(3)),
        date(year, 2, 1) + relativedelta(weekday=MO(3)),
        easter(year) - timedelta(days=2),
        date(year, 5, 31) + relativedelta(weekday=MO(-1)),
        date(year, 9, 1) + relativedelta(weekday=MO(1)),
        _thanksgiving(year),
    ]
    # The NYSE does not observe a Saturday New Year's Day, as that would fall in the previous year.
    closures = [
        *map(_observed_date, fixed_holidays),
        *floating_holidays,
        *UNSCHEDULED_CLOSURES,
    ]
    return {day for day in closures if day.year == year}


def nyse_early_closes(year: int) -> set[date]:
    """Return the sessions in ``year`` that close early."""
    holiday_eves = [date(year, 7, 3), date(year, 12, 24)]
    trading_eves = {day for day in holiday_eves if day.weekday() < FR.weekday}
    return trading_eves | {_thanksgiving(year) + timedelta(days=1)}
