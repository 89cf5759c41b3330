"""Default settings that affect the results: the study window, feeds and text limits."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class StudyWindow:
    """Inclusive date range for which articles are loaded and features are published."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the window starts on {self.first_day}, after {self.last_day}"
            )

    def __str__(self) -> str:
        return f"{self.first_day}/{self.last_day}"

    @property
    def first_instant(self) -> datetime:
        return datetime.combine(self.first_day, time.min, UTC)

    @property
    def last_instant(self) -> datetime:
        """23:59:59 UTC on the last day. Any later fractional second is outside the window."""
        return datetime.combine(self.last_day, time(23, 59, 59), UTC)

    def holds(self, date_col: str) -> Column:
        """Return whether the date column falls within the window."""
        return col(date_col).between(self.first_day, self.last_day)


STUDY_WINDOW = StudyWindow(date(2010, 1, 1), date(2025, 12, 31))

# Chart labels for the subset names found in feed metadata, in stacking order.
SUBSET_LABELS = {
    "sp500_daily_headlines": "S&P 500 Daily Headlines",
    "nyt_articles_2000_present": "New York Times Articles",
    "reddit_finance_sp500": "Reddit Finance SP500",
}

# General-interest subset whose articles are relevant only if they contain a finance keyword.
NEWSPAPER_SUBSET = "nyt_articles_2000_present"

# Metadata keys that may contain the publisher name, in priority order.
PUBLISHER_KEYS = (
    "publisher",
    "publication",
    "source",
    "source_norm",
    "outlet",
    "source_domain",
    "news_outlet",
)

MAX_TEXT_CHARS = 4_000
MAX_TOKENS = 256


@dataclass(frozen=True)
class Cleaning:
    """Settings for cleaning valid feed rows into articles: text length limit and publisher keys."""

    max_text_chars: int = MAX_TEXT_CHARS
    publisher_members: tuple[str, ...] = PUBLISHER_KEYS

    def __post_init__(self) -> None:
        if self.max_text_chars < 1:
            raise ValueError("the text cap must be positive")

    @property
    def source_members(self) -> tuple[str, ...]:
        """The publisher keys, followed by ``dataset`` (the feed name) as a fallback."""
        return (*self.publisher_members, "dataset")


DEFAULT_CLEANING_CONFIG = Cleaning()

# Literal substrings that make a newspaper article relevant. A trailing space is part of the term.
FINANCE_KEYWORDS = (
    "stock",
    "market",
    "s&p",
    "s.p.",
    "spy",
    "nasdaq",
    "dow jones",
    "nyse",
    "wall street",
    "investor",
    "trading",
    "trader",
    "earnings",
    "revenue",
    "profit",
    "dividend",
    "merger",
    "acquisition",
    "ipo",
    "bond",
    "treasury",
    "yield",
    "inflation",
    "interest rate",
    "federal reserve",
    "the fed ",
    "gdp",
    "recession",
    "economic",
    "economy",
    "fiscal",
    "monetary",
    "bank",
    "banking",
    "hedge fund",
    "private equity",
    "venture capital",
    "bull market",
    "bear market",
    "rally",
    "selloff",
    "sell-off",
    "oil price",
    "crude oil",
    "commodit",
    "bitcoin",
    "crypto",
    "quarter",
    "quarterly",
    "fiscal year",
    "annual report",
    "ceo ",
    "cfo ",
    "chief executive",
    "chief financial",
    "share price",
    "market cap",
    "valuation",
    "dow ",
    "ftse",
    "index fund",
    "etf ",
    "mutual fund",
)
