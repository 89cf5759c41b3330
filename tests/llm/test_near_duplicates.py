"""Tests comparing near-duplicate groups and SuperMinHash signatures with brute-force references."""

import random
import re
import statistics
from itertools import combinations

import numpy as np
import pytest

from session_signals.llm import arrays, queries
from session_signals.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from session_signals.llm.superminhash import NUM_SLOTS, ShingleSets, compute_signatures
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_words


def shingles(text, size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {b" ".join(words[start : start + size]) for start in starts}


def brute_force_clusters(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and groups[a] is not groups[b] and 0.79 < len(right) / len(left) < 1.26:
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(s), gid, doc_id == gid)
        for (doc_id, _), s, gid in zip(rows, shingle_sets, group_ids)
    ]


def reference_signature(hashes):
    """Compute a SuperMinHash signature without early termination."""
    signature = [2**64] * NUM_SLOTS
    for value in hashes:
        permutation = list(range(NUM_SLOTS))
        draws = arrays.mix64(
            value + np.arange(1, NUM_SLOTS + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        for rank, draw in enumerate(draws.tolist()):
            swap_idx = rank + ((draw >> 32) * (NUM_SLOTS - rank) >> 32)
            permutation[rank], permutation[swap_idx] = (
                permutation[swap_idx],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw % 2**32
            )
    return signature


def test_early_termination_preserves_signatures():
    sizes = np.array([1, 0, 2, 30, 3_000, 400])
    hashes = np.random.default_rng(0).integers(2**64, size=sizes.sum(), dtype=np.uint64)
    for doc_hashes, signature in zip(
        np.split(hashes, sizes.cumsum()), compute_signatures(ShingleSets(hashes, sizes))
    ):
        assert not len(doc_hashes) or signature.tolist() == reference_signature(
            doc_hashes
        )


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(2**64, size=(400, 100), dtype=np.uint64)
    left, right = (
        compute_signatures(ShingleSets(subset.ravel(), np.full(400, 90)))
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert statistics.mean(estimates) == pytest.approx(0.8, abs=0.004)
    assert statistics.variance(estimates) < 0.7 * 0.8 * 0.2 / NUM_SLOTS


def generate_adversarial_corpus():
    """Generate exact duplicates, near-threshold edits, a transitive chain and a shared passage."""
    rng = random.Random(0)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for idx in rng.sample(range(len(words)), num_edits):
            words[idx] = f"edit{rng.randrange(10**6)}"
        return words

    base = generate_words(rng, 120)
    passage = generate_words(rng, 80)
    chain = [generate_words(rng, 150)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], 3))
    texts = (
        [base] * 150
        + [apply_random_edits(base, rng.randint(1, 9)) for _ in range(250)]
        + chain
    )
    texts += [passage + generate_words(rng, rng.randint(5, 40)) for _ in range(150)]
    texts += [generate_words(rng, rng.randint(1, 4)) for _ in range(100)]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice(" \n").join(words)) for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, as_if_large
):
    rows = generate_adversarial_corpus()
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(block_texts=16)
    )
    assert_same_rows(collect_rows(groups_df), brute_force_clusters(rows, 5))


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = map(" ".join, ["abcde", "ABCD", "fghijklmnopqrs", "fghijklmnop", "É", "é"])
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(words=1)
    )
    assert sorted(collect_rows(groups_df, "doc_id", "component_id")) == list(
        enumerate([0, 0, 2, 3, 4, 5])
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    duplicates = [
        (7, "The same row twice"),
        (None, "one id"),
        (8, "a text without an id"),
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        [*set(EDGE_CASE_ROWS[1:]), duplicates[2]],
    )


def test_empty_input_yields_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_tables(spark, sample_tables):
    rows = collect_rows(queries.read_documents(spark, sample_tables), "doc_id", "text")
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, sample_tables)),
        brute_force_clusters(rows, 2),
    )
