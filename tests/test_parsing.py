"""Test timestamp, metadata and text parsing on synthetic rows, many deliberately malformed."""

import json
import math
import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from session_signals import schemas
from session_signals.functions.metadata import SOURCE_KEYS, with_metadata, with_sources
from session_signals.functions.text import (
    WHITESPACE,
    collapse_whitespace,
    normalize_text,
)
from session_signals.operators.ingest import select_rejected_rows, with_event_times
from session_signals.sources.lookups import create_local_df
from tests.helpers import collect_rows, utc


def feed(spark, rows):
    return create_local_df(spark, rows, schemas.FEED).withColumn("feed", lit("forum"))


def test_timestamp_formats(spark, far_zone):
    expected = {
        "2024-01-02T15:00:00Z": "2024-01-02T15:00",
        " 2024-01-02t15:00:00z ": "2024-01-02T15:00",
        "2024-01-02 15:00:00": "2024-01-02T15:00",
        "2024-01-02T10:00:00-05:00": "2024-01-02T15:00",
        "2024-01-02T15:00:00.1234569+05:30": "2024-01-02T09:30:00.123456",
        "2024-01-02": "2024-01-02",
        "01/02/2024": "2024-01-02",
        "Jan 2, 2024": "2024-01-02",
        "oCt 02, 2024": "2024-10-02",
        "20111230": "2011-12-30",
    } | dict.fromkeys(
        [
            None,
            "",
            "junk",
            "15:00:00",
            "2024",
            "2024-01",
            "2024-1-2",
            "2024-01-02T15:00",
            "2024-01-02Z",
            "2024-01-02\n",
            "2023-02-29",
            "0000-01-01",
            "2024-01-02T24:00:00",
            "2024-01-02T23:59:60Z",
            "2024-01-02T15:00:00+05:99",
            "2024-01-02T15:00:00 UTC",
            "13/01/2024",
            "02/30/2024",
            "Foo 2, 2024",
            "January 2, 2024",
            "20241301",
            "1704207600",
            "٢٠٢٤-01-02",
        ]
    )
    parsed_df = with_event_times(feed(spark, [(text, "", None) for text in expected]))
    assert dict(collect_rows(parsed_df, "date", "event_time_utc")) == {
        text: utc(timestamp) for text, timestamp in expected.items()
    }


def test_truthy_trading_date_takes_precedence_without_fallback(spark):
    expected = (
        {'"2024-01-03T14:30:00Z"': ("date_trading", utc("2024-01-03T14:30"))}
        | dict.fromkeys(
            [
                '""',
                "null",
                "0",
                "-0",
                "0.00",
                "-0.0",
                "0e5",
                "-0e0",
                "false",
                "[]",
                "{ }",
            ],
            ("date", utc("2024-01-02")),
        )
        | dict.fromkeys(
            [
                '"junk"',
                '" "',
                '"0"',
                "true",
                "20240103",
                "NaN",
                '["2024-01-03"]',
                '{"a":1,"a":2}',
            ],
            ("date_trading", None),
        )
    )
    rows = [("2024-01-02", value, f'{{"date_trading": {value}}}') for value in expected]
    parsed = collect_rows(
        with_event_times(feed(spark, rows)), "text", "time_field", "event_time_utc"
    )
    assert {value: (field, timestamp) for value, field, timestamp in parsed} == expected


def test_window_boundaries_and_rejection_reasons(spark):
    rows = [
        ("2010-01-01T00:00:00Z", "accepted", None),
        ("2025-12-31T23:59:59Z", "accepted", "{bad"),
        ("junk", "accepted", '{"date_trading": "2024-01-03"}'),
        ("2009-12-31T23:59:59.999999Z", "before_window", None),
        ("2025-12-31T23:59:59.5Z", "after_window", None),
        (None, "missing_date", None),
        ("", "missing_date", None),
        (" ", "bad_date", None),
        (None, "bad_date_trading", '{"date_trading": "junk"}'),
    ]
    reasons = collect_rows(select_rejected_rows(feed(spark, rows)), "text", "reason")
    assert sorted(reasons) == sorted(
        (text, text) for _, text, _ in rows if text != "accepted"
    )


def resolve_sources_with_spark(spark, documents):
    metadata_df = with_metadata(
        feed(spark, [("", "", text) for text in documents]), SOURCE_KEYS
    )
    resolved = collect_rows(
        with_sources(metadata_df), "extra_fields", "source", "source_key", "subset"
    )
    return {document: tuple(rest) for document, *rest in resolved}


def resolve_sources_with_python(document):
    try:
        metadata = json.loads(document)
    except (TypeError, ValueError):
        metadata = {}
    metadata = metadata if isinstance(metadata, dict) else {}
    names = {
        key: metadata[key].strip()
        for key in SOURCE_KEYS
        if isinstance(metadata.get(key), str)
    }
    key = next((key for key, name in names.items() if name), "none")
    return names.get(key, "unknown"), key, names.get("dataset") or "unknown"


def test_source_resolution_with_edge_case_metadata(spark):
    unknown = ("unknown", "none", "unknown")
    expected = {
        '{"outlet":"B","publisher":" A ","dataset":" d "}': ("A", "publisher", "d"),
        '{"publisher":"\\t\\u00a0","publication":"B  b"}': (
            "B  b",
            "publication",
            "unknown",
        ),
        '{"publisher":7,"outlet":"C"}': ("C", "outlet", "unknown"),
        '{"publisher":"7"}': ("7", "publisher", "unknown"),
        '{"publisher":NaN,"dataset":"d"}': ("d", "dataset", "d"),
        '{"publisher":"A","publisher":"B"}': ("B", "publisher", "unknown"),
        ' {"\\u0070ublisher":"A"}\n': ("A", "publisher", "unknown"),
    } | dict.fromkeys(
        [
            None,
            "",
            "null",
            "[1]",
            "{bad",
            "{'dataset':'d'}",
            '{"dataset":5}',
            '{"Publisher":"A"}',
            '{"inner":{"publisher":"A"}}',
            '[{"dataset":"d"}]',
            '{"dataset":"d"} x',
            '{"dataset":"d"},{}',
            '{"dataset":"d"}]}',
            '{"dataset":"d",}',
            '{"dataset":"d"',
            '{"source":[tru],"dataset":"d"}',
            '{"dataset":"tab\there"}',
            '{"dataset":"d"}],"more":[',
            '{"dataset":"d","weight":+INF}',
        ],
        unknown,
    )
    assert resolve_sources_with_spark(spark, expected) == expected


_JSON_VALUES = st.recursive(
    st.sampled_from([None, True, 0, 7, 1.5, math.nan, -math.inf])
    | st.text(' \t\xa0Aé7"\\{}', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("source"), children),
    max_leaves=3,
)


@st.composite
def damaged_documents(draw):
    pairs = draw(
        st.lists(
            st.tuples(st.sampled_from([*SOURCE_KEYS, "other"]), _JSON_VALUES),
            max_size=5,
        )
    )
    text = (
        "{" + ", ".join(f'"{name}": {json.dumps(value)}' for name, value in pairs) + "}"
    )
    offset = draw(st.integers(0, len(text)))
    insertion = draw(st.text('{}[],:"\\ x', max_size=1))
    return (
        text[:offset]
        + insertion
        + text[offset + draw(st.sampled_from([0, 0, 1, 999])) :]
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(documents=st.lists(damaged_documents(), min_size=20, max_size=40))
def test_metadata_parsing_matches_python_json(spark, documents):
    assert resolve_sources_with_spark(spark, documents) == {
        text: resolve_sources_with_python(text) for text in documents
    }


def test_text_normalization(spark):
    expected = {
        "  a\t\n b ": "a b",
        "a\xa0b\x1cc": "a b c",
        "a\N{ZERO WIDTH SPACE}b": "a\N{ZERO WIDTH SPACE}b",
        None: "",
        " \n": "",
        "\U0001f600" * 4001: "\U0001f600" * 4000,
        "x" * 3999 + "  y": "x" * 3999 + " ",
        " " * 50_000 + "late": "late",
    }
    texts_df = feed(spark, [("", text, "") for text in expected])
    assert dict(collect_rows(texts_df, "text", normalize_text(col("text")))) == expected


def test_whitespace_matches_control_and_unicode_separators(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    separators = {
        char for char in characters if unicodedata.category(char).startswith("Z")
    }
    assert set(WHITESPACE) == separators | set("\t\n\v\f\r\x1c\x1d\x1e\x1f\x85")

    all_chars = "x".join(characters)
    [(cleaned,)] = collect_rows(
        feed(spark, [("", all_chars, "")]), collapse_whitespace(col("text"))
    )
    assert cleaned == " ".join(all_chars.split())
