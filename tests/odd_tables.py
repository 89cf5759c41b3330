"""Generate small synthetic input tables that consist mostly of edge cases.

Timestamps fall on cutoffs, DST transitions and year boundaries; text and metadata are deliberately
malformed; the data is skewed, with a third of the rows sharing one source; and the IDs include the
minimum and maximum 64-bit values.
"""

import json
import random
from datetime import date, timedelta

from session_signals import schemas
from session_signals.config import FINANCE_KEYWORDS, NEWSPAPER_SUBSET, SUBSET_LABELS
from session_signals.functions.calendar import TradingCalendar
from session_signals.queries.tables import FEED_TABLES
from tests.helpers import NAN, utc, write_parquet

SUBSETS = [
    *SUBSET_LABELS,
    NEWSPAPER_SUBSET,
    NEWSPAPER_SUBSET.upper(),
    "unknown",
    "",
    "a.b `c`",
]
SOURCES = ["Hot Wire"] * 4 + [
    "hot wire",
    " Padded ",
    "Étoile",
    "Zed",
    "\U0001f4c8",
    "￥",
    "",
    "7",
]

WORDS = [
    "gains",
    "LOSSES",
    "steady",
    "Stock",
    "crispy",
    "banking",
    "the Fed",
    "the Fed.",
    "S&P",
    "s.p.",
    "super",
    "window",
    "ceo",
    "2024",
    "garden",
    "show",
    "recipe",
    "naïve",
    "STOC\N{KELVIN SIGN}",
    "İPO",
    "\U0001f4c9",
    "a\N{ZERO WIDTH SPACE}b",
    "1bond",
    "x-bond",
]
TOKENS = ["[CLS]", "gains", "losses", "steady", "stock", "stoc", "2024", "na", "s"]
SEPARATORS = [" "] * 6 + ["\t\n", "\xa0", "\x1c", "\u2028 ", "\u3000", "\x85"]

INSTANTS = [
    "2009-12-31T20:59:59",
    "2009-12-31T23:59:59",
    "2010-01-01T00:00:00",
    "2012-10-29T14:00:00",
    "2019-12-31T23:45:00",
    "2020-01-01T00:00:00",
    "2020-01-01T00:30:00",
    "2020-12-31T23:59:59.999999",
    "2021-12-31T20:59:59.999999",
    "2021-12-31T21:00:00",
    "2023-01-01T00:00:00",
    "2024-03-08T20:30:00",
    "2024-03-11T20:00:00",
    "2024-11-03T05:30:00",
    "2024-11-29T17:59:59",
    "2024-11-29T18:00:00",
    "2024-12-31T23:59:59",
    "2025-12-31T21:00:00",
    "2025-12-31T23:59:59",
    "2025-12-31T23:59:59.5",
    "1969-12-27T23:59:59.5",
    "2031-07-05T12:00:00",
]

DATES = [
    None,
    "",
    " ",
    "junk",
    "15:00:00",
    "2024",
    "2024-1-2",
    "2024-02-30",
    "2024-01-02T24:00:00Z",
    "1704207600",
    "2024-01-02T15:00",
    "2024-01-02\n",
    " 2020-05-04 ",
    "2024-01-02t15:00:00z",
    "2020-06-01T10:00:00.1234567-05:00",
    "2010-01-01T00:30:00+01:00",
    "01/02/2020",
    "13/02/2024",
    "JAN 2, 2024",
    "Feb 29, 2023",
    "20200229",
    "2024-01-02 15:00:00",
]

METADATA = [
    None,
    "",
    "{}",
    "{bad",
    "[1]",
    "null",
    "7",
    "{'dataset': 'd'}",
    '{"dataset": "d"} trailing',
    '{"dataset": "d"}{"dataset": "e"}',
    '{"dataset": "d", "stocks": ["AB"',
    '[{"dataset": "d"}]',
    '{"publisher": "A", "publisher": "B", "outlet": "C"}',
    '{"publisher": "A", "publisher": null}',
    '{"publisher": NaN, "dataset": "\\u00a0d\\t", "weight": -Infinity}',
    '{"Publisher": "A", "": 1}',
    '{"publisher": {"x": 1, "x": 2}, "outlet": "C", "crawl": {"source": "inner"}}',
    '{"publisher": 7, "publication": "7", "source": ["A"]}',
    '{"dataset": 5, "stocks": "AB"}',
    '{"date_trading": NaN}',
    '{"date_trading": 20240102}',
    '{"date_trading": 0.0}',
    '{"date_trading": [ ]}',
    '{"date_trading": " "}',
    '{"date_trading": "0"}',
    '{"date_trading": true}',
    '{"stocks": [" ab ", "AB", 7, null, "", ["CD"], {"x": 1, "x": 2}, NaN, "cd"]}',
]


class EdgeCaseRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def instant(self):
        draw = self.random.random()
        if draw < 0.3:
            return utc(self.random.choice(INSTANTS))
        start = utc(
            self.random.choice(["2018-11-26", "2019-12-20", "2021-12-20", "2024-11-20"])
        )
        days = self.random.randrange(3 if draw < 0.6 else 25)
        return start + timedelta(
            days=days, hours=14, minutes=15 * self.random.randrange(32)
        )

    def text(self):
        length = self.random.choice([0, 1, 1, 2, 3, 5, 8, 8, 8, 900])
        pieces = (
            self.random.choice(WORDS) + self.random.choice(SEPARATORS)
            for _ in range(length)
        )
        return self.random.choice([None, "Stock gains", *["".join(pieces)] * 8])

    def metadata(self):
        if self.random.random() < 0.3:
            return self.random.choice(METADATA)
        chain_index = self.random.randrange(40)
        fields = {
            "dataset": self.random.choice(SUBSETS),
            "publisher": self.random.choice(SOURCES),
            "stocks": self.random.sample(["AB", "cd", "EF"], 2),
            "date_trading": self.instant().isoformat(),
        }
        fields = {
            name: value for name, value in fields.items() if self.random.random() < 0.7
        }
        if "publisher" not in fields:
            fields |= {
                "outlet": f"chain {chain_index}",
                "source_domain": f"chain {chain_index + 1}",
            }
        return json.dumps(fields)

    def feed_row(self):
        if self.random.random() < 0.15:
            return "2020-03-16", "Stock gains", None
        raw_date = self.random.choice(
            [self.instant().isoformat(), self.random.choice(DATES)]
        )
        return raw_date, self.text(), self.metadata()

    def raw_row(self, raw_id):
        raw_date, text, metadata = self.feed_row()
        event_time = self.instant() if self.random.random() < 0.95 else None
        source = self.random.choice(SOURCES)
        subset = self.random.choice(SUBSETS)
        return raw_id, event_time, raw_date, text, metadata, source, subset

    def score_row(self, raw_row):
        if self.random.random() < 0.1:
            raw_row = self.raw_row(raw_row[0])
        raw_id, event_time, _, _, _, source, subset = raw_row
        label = self.random.choice(
            ["positive", "NEG", "neutral", "neg_pos", "LABEL_0", "", None]
        )
        score = self.random.choice(
            [None, NAN, 0.0, -0.0, 1.0, -1.0] + [self.random.uniform(-1, 1)] * 9
        )
        if source == "Zed":
            score = 0.1
        if source == "7":
            score = self.random.choice([None, NAN])
        return raw_id, event_time, source, subset, label, score


def write_edge_case_tables(output_dir, articles=700, seed=1):
    """Write all input tables as Parquet. With ``articles=0``, only the lookup tables have rows."""
    generator = EdgeCaseRowGenerator(seed)
    rng = generator.random
    ids = [-(2**63), 2**63 - 1, 0, *rng.sample(range(1, 2**40), articles + 20)]
    raw_rows = [generator.raw_row(raw_id) for raw_id in ids[:articles]]
    orphan_rows = (
        [generator.raw_row(raw_id) for raw_id in ids[articles:]] if articles else []
    )
    calendar = TradingCalendar.nyse(2008, 2026)
    days = [date(2009, 12, 20) + timedelta(days=n) for n in range(5880)]
    tables = {
        **{
            name: (schemas.FEED, [generator.feed_row() for _ in range(articles // 2)])
            for name in FEED_TABLES
        },
        "news_raw": (schemas.RAW, raw_rows),
        "news_scored": (
            schemas.SCORES,
            [
                generator.score_row(row)
                for row in raw_rows + orphan_rows
                if rng.random() < 0.75
            ],
        ),
        "reviewed_labels": (
            schemas.VERDICTS,
            [
                (
                    row[0],
                    rng.choice([None, "positive", "negative", "neutral"]),
                    rng.choice([None, True, False]),
                )
                for row in raw_rows + orphan_rows
                if rng.random() < 0.6
            ],
        ),
        "gate_keywords": (
            schemas.KEYWORDS,
            [(word,) for word in (*FINANCE_KEYWORDS, "naï", "c++", "(")],
        ),
        "exchange_closures": (
            schemas.CLOSURES,
            [(day, True, "holiday") for day in (*calendar.holidays, date(2019, 12, 21))]
            + [(day, False, "early close") for day in calendar.early_closes],
        ),
        "model_weights": (
            schemas.WEIGHTS,
            [
                (model, token, *(float(rng.randint(-3, 3)) for _ in range(3)))
                for model in ("base", "candidate")
                for token in TOKENS
            ],
        ),
        "index_prices": (
            schemas.PRICES,
            [
                (day, rng.choice([None, NAN, 0.0, -5.0] + [rng.uniform(90, 110)] * 60))
                for day in days
                if rng.random() < 0.97
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(f"{output_dir}/{name}.parquet", rows, schema)
    return str(output_dir)
