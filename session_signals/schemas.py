"""Explicit table schemas. Schema inference is never used, so empty tables are also readable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# With EXISTS_DEFAULT, a column missing from a file reads as "", while stored nulls stay null.
FEED = StructType(
    [
        StructField(name, STRING, metadata={"EXISTS_DEFAULT": "''"})
        for name in ("date", "text", "extra_fields")
    ]
)

# A rejected row keeps the id it would have been assigned, so it can be replayed idempotently.
QUARANTINE = schema(
    raw_id=LONG,
    feed=STRING,
    date=STRING,
    text=STRING,
    extra_fields=STRING,
    reason=STRING,
)

RAW = schema(
    raw_id=LONG,
    event_time_utc=TIMESTAMP,
    date_utc=STRING,
    text=STRING,
    extra_fields=STRING,
    source=STRING,
    subset=STRING,
)

# The store also records each article's feed, which is null for rows from an imported table.
STORED_RAW = schema(RAW, feed=STRING)

YEAR_COUNTS = schema(
    subset=STRING, event_year=LONG, row_count=LONG, earliest_date=DATE, latest_date=DATE
)

SCORES = schema(
    raw_id=LONG,
    event_time_utc=TIMESTAMP,
    source=STRING,
    subset=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)

# Partial aggregates (score moments) per source and session, from which features can be derived.
SESSION_CELLS = schema(
    source=STRING,
    session=DATE,
    row_count=LONG,
    score_count=LONG,
    score_mean=DOUBLE,
    score_m2=DOUBLE,
    score_min=DOUBLE,
    score_max=DOUBLE,
)

FEATURES = schema(
    session=DATE, news_count=LONG, sent_mean=DOUBLE, sent_std=DOUBLE, sent_sum=DOUBLE
)

VERDICTS = schema(raw_id=LONG, gold_label=STRING, is_finance=BOOLEAN)

KEYWORDS = schema(keyword=STRING)

CLOSURES = schema(closure_date=DATE, full_day=BOOLEAN, reason=STRING)

WEIGHTS = schema(
    model=STRING, token=STRING, w_positive=DOUBLE, w_negative=DOUBLE, w_neutral=DOUBLE
)

PRICES = schema(trade_date=DATE, close_price=DOUBLE)
