"""NumPy and Arrow utilities shared by the operators' executor-side code."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of rows where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct_per_run(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's sorted distinct values, their counts, and the distinct count per run."""
    values = values.copy()
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:end].sort()
    run_ids = lengths_to_run_ids(lengths)
    first_indices = run_starts(values, run_ids)
    counts = np.diff(first_indices, append=len(values))
    return (
        values[first_indices],
        counts,
        np.bincount(run_ids[first_indices], minlength=len(lengths)),
    )


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    positions = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[positions] == targets, positions, -1)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with total weight up to ``max_weight``. An oversized row gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` of text, to bound the size of derived arrays."""
    sizes = pc.binary_length(texts).to_numpy()
    # Allow some slack to avoid a tiny last slice when a batch is just over a multiple of the target.
    return slice_by_weight(sizes, target_bytes + target_bytes // 16)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused Arrow and C allocator memory, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by numeric, non-null key columns.

    With many small groups, this is much cheaper than having Spark send each group separately.
    """
    group_slices, current_key = [], None
    for batch in batches:
        key_arrays = [batch[key_col].to_numpy() for key_col in key_cols]
        for start, end in pairwise([*run_starts(*key_arrays).tolist(), len(batch)]):
            key = [key_array[start] for key_array in key_arrays]
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:end])
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)
