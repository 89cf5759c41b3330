"""Input text normalization for the operators, and tokenization into arrays of word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from session_signals.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = b" \t\n\v\f\r"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_TO_SPACE = bytes.maketrans(ASCII_WHITESPACE, b" " * len(ASCII_WHITESPACE))
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 64


class WordHashes(NamedTuple):
    """The 64-bit word hashes of a batch of texts, in order, and the word count per text."""

    hashes: np.ndarray
    counts: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless the user has set a size.

    Spark's default is 64 MB, and every task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def join_with_spaces(texts: pa.Array) -> bytes:
    """Concatenate texts with a space on both sides of each, mapping ASCII whitespace to spaces."""
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return (b" " + b"  ".join(encoded_texts) + b" ").translate(_WHITESPACE_TO_SPACE)


def split_words(texts: pa.Array) -> WordHashes:
    """Split on ASCII whitespace and hash each word without normalizing it."""
    data = join_with_spaces(texts)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 2)
    return WordHashes(
        _hash_spans(data, starts, ends - starts),
        np.diff(starts.searchsorted(text_offsets)),
    )


def split_terms(texts: pa.Array) -> WordHashes:
    """Split into lowercased runs of Unicode letters, marks and digits, and hash each term."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN \n]+", " ")
    return split_words(pc.utf8_lower(cleaned))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in vectorized 8-byte steps. The rare long spans are hashed individually."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    first_chunks = uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        if not len(pending):
            break
        remaining = lengths[pending] - offset
        next_chunks = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_chunks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
