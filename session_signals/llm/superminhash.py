"""Word shingling and SuperMinHash signatures (Ertl, 2017).

Each shingle seeds a random permutation of the signature slots. Its candidate value for the slot at
rank j is j plus a random fraction, and each slot keeps the minimum candidate. As with MinHash, the
probability that two signatures match in a slot equals the Jaccard similarity of the sets. Because
a shingle's candidates are evenly spread, the estimator's variance is reduced by up to half for
small sets. Once all slots are filled, higher ranks cannot lower any minimum, so most shingles of a
long text generate only one candidate.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from session_signals.llm import arrays
from session_signals.llm.texts import split_words

# Divisible by many LSH band sizes, and small enough for a slot index to fit in one byte.
NUM_SLOTS = 252

_RANK_SHIFT = 32
_EMPTY_SLOT = np.uint64(2**64 - 1)
_SHUFFLE_BATCH_SIZE = 2**15


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, concatenated, and the count per text."""

    hashes: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash ASCII-lowercased word n-grams. A text under ``shingle_size`` words is one shingle."""
    hashes, word_counts = split_words(pc.ascii_lower(texts))
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = arrays.lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = hashes
    shingles = padded
    for offset in range(1, shingle_size):
        shingles = arrays.mix64(shingles[:-1]) + padded[offset:]
    shingles = shingles[arrays.concat_ranges(starts[:-1], shingle_counts)]
    distinct_hashes, _, sizes = arrays.distinct_per_run(shingles, shingle_counts)
    return ShingleSets(distinct_hashes, sizes)


def compute_signatures(sets: ShingleSets) -> np.ndarray:
    """Return ``NUM_SLOTS`` values per set, each packing a rank above a 32-bit fraction."""
    signatures = np.full((len(sets.sizes), NUM_SLOTS), _EMPTY_SLOT)
    starts = arrays.lengths_to_offsets(sets.sizes)[:-1]
    # Sets of similar size finish at similar ranks, so batch them together.
    size_order = np.argsort(sets.sizes)
    for batch_slice in arrays.slice_by_weight(
        sets.sizes[size_order], _SHUFFLE_BATCH_SIZE
    ):
        rows = size_order[batch_slice]
        shingles = sets.hashes[arrays.concat_ranges(starts[rows], sets.sizes[rows])]
        signatures[rows] = _compute_slot_minima(shingles, sets.sizes[rows])
    return signatures


def _compute_slot_minima(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run all shingles' Fisher-Yates shuffles in lockstep, dropping sets with no empty slots."""
    minima = np.full((len(sizes), NUM_SLOTS), _EMPTY_SLOT)
    set_ids = arrays.lengths_to_run_ids(sizes)
    permutations = offsets = None
    for rank in range(NUM_SLOTS):
        shingles = shingles + arrays.GOLDEN_GAMMA
        random_bits = arrays.mix64(shingles)
        slots = swap_indices = (
            (random_bits >> 32) * np.uint64(NUM_SLOTS - rank) >> 32
        ).view(np.int64) + rank
        if rank:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        candidates = random_bits & np.uint64(2**_RANK_SHIFT - 1) | np.uint64(
            rank << _RANK_SHIFT
        )
        np.minimum.at(minima.ravel(), set_ids * NUM_SLOTS + slots, candidates)

        active = np.flatnonzero((minima.max(axis=1) == _EMPTY_SLOT)[set_ids])
        if not len(active):
            break
        shingles = shingles[active]
        set_ids = set_ids[active]
        if rank:
            offsets = offsets[active]
        else:
            # Only shingles still active after the first rank need a materialized permutation.
            offsets = np.arange(len(active)) * NUM_SLOTS
            permutations = np.tile(np.arange(NUM_SLOTS, dtype=np.uint8), len(active))
            permutations[offsets + swap_indices[active]] = 0
    return minima


def compute_band_buckets(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH bucket hash per band of ``band_size`` slots, salted with the band index."""
    num_bands = NUM_SLOTS // band_size
    buckets = np.arange(num_bands, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    for slot in range(band_size):
        buckets = arrays.mix64(
            buckets + signatures[:, slot * num_bands : (slot + 1) * num_bands]
        )
    return buckets.view(np.int64)
