"""Builders for small synthetic inputs and helpers for comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from session_signals import schemas
from session_signals.models.catalog import Model
from session_signals.operators.skew import BROADCAST_LIMIT_SETTING
from session_signals.sources.lookups import create_local_df

TOLERANCE = 1e-7
NAN = float("nan")

# Force large-data code paths on small inputs: no partition coalescing or size-based broadcasts.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_UTC_ZONE_SETTINGS = {"spark.sql.session.timeZone": "Pacific/Apia"}


def utc(text):
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_parquet(path, rows, schema):
    """Write tuples to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def feed_row(text, date="2024-01-02T15:00:00Z", **extra_fields):
    return (
        date,
        text,
        json.dumps({"dataset": "forum", "publisher": "Wire"} | extra_fields),
    )


def raw_row(
    raw_id, text, time="2024-01-02T15:00", subset="forum", source="Wire", extra=None
):
    return raw_id, utc(time), None, text, extra, source, subset


def score_row(
    raw_id, score, time="2024-01-02T15:00", source="Wire", subset="forum", label=""
):
    return raw_id, utc(time), source, subset, label, score


def create_raw_df(spark, rows):
    return create_local_df(spark, rows, schemas.RAW)


def create_scores_df(spark, rows):
    return create_local_df(spark, rows, schemas.SCORES)


class CountingModel:
    """Fake model that counts its loads and scored texts, and raises on the ``poison`` text."""

    def __init__(self, spark, name="counting", poison=None):
        self.loads = 0
        self._seen = text_counter = spark.sparkContext.accumulator(0)

        def classify(texts):
            if poison in texts:
                raise RuntimeError("made-up failure")
            text_counter.add(len(texts))
            labels = [
                "POS" if "gains" in text else "neg" if "losses" in text else "other"
                for text in texts
            ]
            return labels, [0.5 + len(text) % 50 / 100 for text in texts]

        def load():
            self.loads += 1
            return classify

        self.model = Model(name, load)

    @property
    def texts(self):
        return self._seen.value


@contextmanager
def crash_before_commit(table, after=0):
    """Allow ``after`` commits, then simulate a crash between the next write and its commit."""
    original_commit = table._commit
    allowed_commits = iter(range(after))

    def failing_commit(record):
        if next(allowed_commits, None) is None:
            raise RuntimeError("made-up crash")
        return original_commit(record)

    with (
        mock.patch.object(table, "_commit", failing_commit),
        pytest.raises(Exception, match="made-up crash"),
    ):
        yield


def _plain(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _to_tuples(table):
    return [
        tuple(map(_plain, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples, with timestamps in UTC regardless of the host time zone."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _row_sort_key(row):
    """Sort by non-float columns first so that floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.4f}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return abs(left - right) <= TOLERANCE or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal in any order, comparing floats within ``TOLERANCE``."""
    assert len(actual) == len(expected)
    for got, want in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            _values_match(*pair) for pair in zip(got, want, strict=True)
        ), f"{got} != {want}"


def run_sql(sql, tables_dir):
    """Run a DuckDB query over the Parquet tables in ``tables_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, tables_dir):
    return _to_tuples(run_sql(sql, tables_dir))


def _get_column_types(table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_matches_sql(df, sql, tables_dir):
    """Assert that column names, types and rows match the result of the SQL query.

    If the query omits ``raw_id``, that column only has to be unique and non-null.
    """
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    if "raw_id" in actual.column_names and "raw_id" not in expected.column_names:
        ids = actual["raw_id"]
        assert ids.null_count == 0 and len(ids.unique()) == len(ids)
        actual = actual.drop_columns("raw_id")
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
