"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every character n-gram of length ``gram``. From each sliding window
of ``window`` hashes, the minimum (rightmost on ties) is selected along with its position. Selection
depends only on the window's contents, so two texts with a common substring of ``gram + window - 1``
characters are guaranteed to share a fingerprint at the same offset within that substring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    inline,
    lit,
    size,
    transform,
    try_divide,
)

from session_signals.llm import arrays
from session_signals.llm.texts import sanitize_text
from session_signals.workers import get_or_create_per_process

# Sort keys pack the hash into the upper 48 bits and its position in the segment into the lower 16.
_POSITION_BITS = 16
_SEGMENT_SIZE = 2**_POSITION_BITS
_POSITION_MASK = np.uint64(_SEGMENT_SIZE - 1)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters.

    Matches shorter than ``gram`` characters are ignored. Matches of at least ``guarantee``
    characters are always detected.
    """

    gram: int = 16
    window: int = 25

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1 or self.guarantee > _SEGMENT_SIZE // 2:
            raise ValueError(
                f"gram and window must be positive and span at most {_SEGMENT_SIZE // 2}"
            )

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1


def fingerprint(
    text: Column | str, config: WinnowingConfig = WinnowingConfig()
) -> Column:
    """Return a struct of the full text's selected 48-bit ``hashes`` and zero-based ``positions``.

    Null or empty text yields empty arrays. Text shorter than a window or an n-gram is treated as
    a single window or n-gram, so non-empty text always yields at least one hash. Case and
    whitespace are significant; normalize them beforehand to ignore such differences.
    """

    @arrow_udf("hashes array<long>, positions array<int>")
    def winnow_texts(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(*(winnow(value.as_py(), config) for value in texts))
        offsets = arrays.lengths_to_offsets([len(doc_hashes) for doc_hashes in hashes])
        list_arrays = [
            pa.ListArray.from_arrays(offsets, np.concatenate(c))
            for c in (hashes, positions)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    return winnow_texts(sanitize_text(text))


def build_fingerprint_index(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return one (``doc_id``, ``position``, ``hash``) row per fingerprint, for locating passages.

    Null and empty texts produce no rows. Null and duplicate IDs are passed through unchanged.
    """
    fingerprints = docs.select("doc_id", fingerprint("text", config).alias("chosen"))
    pairs = arrays_zip("chosen.positions", "chosen.hashes")
    return fingerprints.select("doc_id", inline(pairs).alias("position", "hash"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint's hashes as space-separated hexadecimal values, in text order."""
    return array_join(transform(fingerprint_col["hashes"], F.hex), " ")


def winnow(text: str, config: WinnowingConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes and positions, processing text in bounded, overlapping segments."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    gram_size = min(config.gram, len(text))
    window_size = min(config.window, len(text) - gram_size + 1)
    overlap = gram_size + window_size - 2
    hashes, positions, last_position = [], [], -1
    for start in range(0, len(text) - overlap, _SEGMENT_SIZE - overlap):
        keys = (
            gram_hashes(text[start : start + _SEGMENT_SIZE], gram_size)
            << _POSITION_BITS
        )
        # Invert the positions so that ties between minimum hashes resolve to the rightmost one.
        keys |= _POSITION_MASK - np.arange(len(keys), dtype=np.uint64)
        min_keys = _window_minima(keys, window_size)
        min_keys = min_keys[arrays.run_starts(min_keys)]
        min_positions = (_POSITION_MASK - (min_keys & _POSITION_MASK)).astype(
            np.int32
        ) + start
        is_new = min_positions > last_position
        hashes.append((min_keys[is_new] >> _POSITION_BITS).view(np.int64))
        positions.append(min_positions[is_new])
        last_position = min_positions[-1]
    return np.concatenate(hashes), np.concatenate(positions)


def gram_hashes(segment: str, gram_size: int) -> np.ndarray:
    """Compute Karp-Rabin hashes of all n-grams from prefix-sum differences, then mix the bits."""
    powers, inverse_powers = get_or_create_per_process(
        "rolling hash powers", _hash_base_powers
    )
    code_points = np.frombuffer(segment.encode("utf-32-le"), np.uint32)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
    gram_sums = prefix_sums[gram_size:] - prefix_sums[:-gram_size]
    return (
        arrays.mix64(
            gram_sums * inverse_powers[: len(gram_sums)] + np.uint64(gram_size)
        )
        >> _POSITION_BITS
    )


def _hash_base_powers() -> list[np.ndarray]:
    base = int(arrays.GOLDEN_GAMMA)
    return [
        np.full(_SEGMENT_SIZE, factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    ]


def _window_minima(keys: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys
