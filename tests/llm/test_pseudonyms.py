"""Test pseudonymization with independent validators. All values and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from session_signals.llm import queries
from session_signals.llm.pseudonyms import (
    FORMATS,
    UNCHECKED_CARD,
    pseudonymize_documents,
    pseudonymize_text,
)
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

SECRET = "made-up secret"

VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ipv4": ["192.0.2.55", "10.200.3.255"],
    "phone": ["+1 (212) 555-0100", "212-555-0100", "+12125550100", "+44 20 7946 0958"],
    "email": [
        "Jo.Doe42@example.com",
        "jo.doe42@mail.example.org",
        "rené+x@example.com",
    ],
    "date": [
        "2020-11-23",
        "11/23/2020",
        "23.11.2020",
        "Nov 23, 2020",
        "23 November 2020",
    ],
}
DATE_LAYOUTS = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%b %d, %Y", "%d %B %Y"]

LOOKALIKES = [
    "4111111111111112 9780000000008 1700000000004",
    "DE00370400440532013000",
    "666-12-3456 000-12-3456 123-00-4567",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "2021-02-29 2020-13-01 31/31/2020",
    "x4111111111111111 41111111111111110000000",
    "version 4.0, 1999 items at 12:30, @handle, a@b",
    "٤١١١١١١١١١١١١١١١",
]


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    result_col = pseudonymize_text("text", secret, **options)
    rows = sorted(
        collect_rows(create_documents_df(spark, enumerate(texts)), "doc_id", result_col)
    )
    return [result for _, result in rows]


def luhn_checksum(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def new(spark):
    """Return the pseudonyms for each PII type, in the same order as ``VALUES``."""
    result_iter = iter(
        pseudonymize_texts(
            spark, [f"See ({v})." for values in VALUES.values() for v in values]
        )
    )
    results = {
        kind: [next(result_iter) for _ in values] for kind, values in VALUES.items()
    }
    assert all(row["kinds"] == [kind] for kind, rows in results.items() for row in rows)
    return {
        kind: [re.fullmatch(r"See \((.*)\)\.", row["text"])[1] for row in rows]
        for kind, rows in results.items()
    }


def test_replaces_every_value_and_preserves_format(new):
    for kind, values in VALUES.items():
        for value, pseudonym in zip(values, new[kind]):
            assert pseudonym != value
            assert "Nov" in value or shape(pseudonym) == shape(value)


def test_pseudonyms_are_valid_values(new):
    assert [(card[0], luhn_checksum(card) % 10) for card in new["card"]] == [
        ("4", 0),
        ("4", 0),
        ("3", 0),
    ]
    for iban in (value.replace(" ", "") for value in new["iban"]):
        assert (
            int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97
            == 1
        )
    assert all(
        re.match(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)", ssn) for ssn in new["ssn"]
    )
    assert all(map(ipaddress.IPv4Address, new["ipv4"]))
    assert new["phone"][3].startswith("+44 ") and new["email"][0].endswith(
        "@example.com"
    )


def test_pseudonyms_are_consistent_across_formats(new):
    assert len(set(map(datetime.strptime, new["date"], DATE_LAYOUTS))) == 1
    assert len({extract_digits(phone)[-10:] for phone in new["phone"][:3]}) == 1
    assert len({email.lower().split("@")[0] for email in new["email"][:2]}) == 1
    assert all(
        extract_digits(new[kind][0]) == extract_digits(new[kind][1])
        for kind in ("card", "iban")
    )


def test_non_pii_lookalikes_are_unchanged(spark):
    assert pseudonymize_texts(spark, LOOKALIKES) == [
        {"text": text, "kinds": []} for text in LOOKALIKES
    ]


def test_pseudonymization_is_a_reversible_permutation(spark):
    emails = [f"{number:03d}@example.com" for number in range(1_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (*range(0, 73_049, 97), 73_048)
    ]
    adjacent_values = [
        value for kind in VALUES if kind != "date" for value in VALUES[kind][:2]
    ]
    texts = [" ".join(values) for values in (emails, dates, adjacent_values)]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert [len(row["kinds"]) for row in pseudonymized] == [
        1_000,
        len(dates),
        len(adjacent_values),
    ]
    assert (
        sorted(pseudonymized[0]["text"].split())
        == emails
        != pseudonymized[0]["text"].split()
    )
    restored = pseudonymize_texts(
        spark, [row["text"] for row in pseudonymized], restore=True
    )
    assert [row["text"] for row in restored] == texts


def test_secret_handling_and_mistyped_cards(spark, new):
    cards = ["4111111111111111", "9111111111111112"]
    valid, mistyped = pseudonymize_texts(
        spark, cards, "another", formats=(*FORMATS, UNCHECKED_CARD)
    )
    assert valid["text"] not in (cards[0], new["card"][0])
    assert (
        mistyped["text"] != cards[1]
        and luhn_checksum(mistyped["text"]) % 10 == luhn_checksum(cards[1]) % 10
    )
    with pytest.raises(ValueError, match="secret"):
        pseudonymize_text("text", "")


def test_edge_case_rows_and_extra_columns_pass_through(spark, new):
    padding = "a" * 300_000 + " " + "1" * 300_000 + " "
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, padding + VALUES["date"][-1])]
    )
    docs_df = docs_df.withColumn("n_chars", lit(-1))
    result_df = pseudonymize_documents(docs_df, SECRET)
    expected = [*EDGE_CASE_ROWS, (1, padding + new["date"][-1])]
    assert result_df.dtypes == docs_df.dtypes and result_df.limit(0).isEmpty()
    assert_same_rows(
        collect_rows(result_df, "doc_id", "text", "n_chars", "kinds"),
        [(n, text, -1 if text is None else len(text), "extra") for n, text in expected],
    )


def test_query_avoids_udfs_and_shuffles_and_preserves_clean_texts(
    spark, sample_tables, capsys
):
    with settings(spark, {queries.SECRET_CONFIG_KEY: SECRET}):
        result_df = queries.pseudonymized_documents(spark, sample_tables)
    result_df.explain()
    assert not re.search("Python|Arrow|Join|hashpartitioning", capsys.readouterr().out)

    original_texts = dict(
        collect_rows(queries.read_documents(spark, sample_tables), "doc_id", "text")
    )
    pii_pattern = r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    for doc_id, text, _, n_replaced in collect_rows(result_df):
        assert (text == original_texts[doc_id]) == (n_replaced == 0)
        assert not any(
            value in text for value in re.findall(pii_pattern, original_texts[doc_id])
        )
