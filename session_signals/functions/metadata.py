"""Parse the schemaless JSON object in ``extra_fields``.

Values are parsed as variants because their JSON type matters: ``{"publisher": "7"}`` has a valid
publisher name, but ``{"publisher": 7}`` does not.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    to_json,
    transform,
    trim,
    upper,
    when,
)
from pyspark.sql.types import ArrayType, MapType, VariantType

from session_signals.config import DEFAULT_CLEANING_CONFIG
from session_signals.functions.evaluation import evaluate_once
from session_signals.functions.text import strip_whitespace
from session_signals.schemas import STRING, schema

SOURCE_KEYS = DEFAULT_CLEANING_CONFIG.source_members
UNKNOWN = "unknown"

# Randomized so that input data cannot spoof the sentinel.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def with_metadata(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add a ``metadata`` column: a struct of the given keys, or a map of all keys by default.

    The column is null unless ``extra_fields`` is exactly one JSON object. Unquoted NaN and Infinity
    are allowed. For duplicate keys, the struct keeps the last value and the map keeps all, in order.

    This enables ``spark.sql.variant.allowDuplicateKeys`` on the session and does not restore it,
    because Spark reads it only at execution time. Without it, a duplicate key in a nested object
    would make the whole record unparseable.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if keys is None:
        metadata_type = MapType(STRING, VariantType())
    else:
        metadata_type = schema(**dict.fromkeys([*keys, _END_SENTINEL], VariantType()))
    envelope_schema = schema(values=ArrayType(metadata_type), corrupt=STRING)
    envelope = from_json(
        _wrap_for_strict_parsing(col("extra_fields")),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )
    document, sentinel = (get("metadata.values", index) for index in (0, 1))
    has_sentinel = (size("metadata.values") == 2) & sentinel[_END_SENTINEL].isNotNull()
    is_valid = col("metadata.corrupt").isNull() & has_sentinel
    parsed_df = df.withColumn("metadata", evaluate_once(envelope))
    return parsed_df.withColumn("metadata", when(is_valid, document))


def _wrap_for_strict_parsing(document: Column) -> Column:
    """Wrap the document so that invalid JSON can be detected with ``from_json``.

    ``from_json`` ignores content after the first value, so the document is placed in an array,
    directly followed by a sentinel. It also accepts other spellings of infinity (``INF``,
    ``+Infinity``), which are rejected here.
    """
    unquoted_text = regexp_replace(document, r'"(?:[^"\\]++|\\.)*+"', "")
    may_have_invalid_infinity = document.contains("INF") | document.contains("+I")
    return when(
        ~(may_have_invalid_infinity & unquoted_text.rlike(r"INF|\+I")),
        concat(lit('{"values":['), document, lit(f',{{"{_END_SENTINEL}":true}}]}}')),
    )


def member(name: str) -> Column:
    """Return a field of the struct added by ``with_metadata``, or null if the key was missing."""
    return col("metadata")[name]


def json_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def is_truthy(value: Column) -> Column:
    """Return true unless the value is missing, null, false, 0 or an empty string, array or object."""
    return coalesce(~to_json(value).isin(*_EMPTY_VALUES), lit(False))


def extract_names(keys: Sequence[str]) -> Column:
    """Return an array of each key's trimmed value, with null if blank, missing or not a string."""
    values = array(*map(member, keys))
    strings = transform(values, lambda value: strip_whitespace(json_string(value)))
    return transform(strings, lambda name: when(name != "", name))


def with_sources(
    metadata_df: DataFrame, keys: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Add ``source``, ``source_key`` and ``subset`` to rows whose metadata includes ``keys``.

    ``source`` is the first non-blank name among the keys, and ``source_key`` is the key it came
    from. ``subset`` is the feed named in the metadata, regardless of the article's input file.
    """
    source = get(array_compact("names"), 0)
    source_key = get(lit(list(keys)), (array_position("names", source) - 1).cast("int"))
    subset = get("names", keys.index("dataset"))
    source_columns = {
        "source": coalesce(source, lit(UNKNOWN)),
        "source_key": coalesce(source_key, lit("none")),
        "subset": coalesce(subset, lit(UNKNOWN)),
    }
    names_df = metadata_df.withColumn("names", extract_names(keys))
    return names_df.withColumns(source_columns).drop("names")


def extract_tickers() -> Column:
    """Return the distinct, uppercased, non-empty strings in ``stocks``, or null if not an array."""
    elements = member("stocks").try_cast("array<variant>")
    symbols = transform(elements, lambda element: upper(trim(json_string(element))))
    return array_distinct(F.filter(symbols, lambda symbol: symbol != ""))
