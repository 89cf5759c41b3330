"""Test winnowing against a brute-force reference that takes the minimum hash of every window."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from session_signals.llm.winnowing import (
    WinnowingConfig,
    format_fingerprint,
    fingerprint,
    build_fingerprint_index,
    gram_hashes,
    jaccard_similarity,
    winnow,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_words


def brute_force_fingerprints(text, gram_size, window_size):
    gram_size = min(gram_size, len(text))
    grams = (
        [text[start : start + gram_size] for start in range(len(text) - gram_size + 1)]
        if text
        else []
    )
    hash_by_gram = {gram: int(gram_hashes(gram, gram_size)[0]) for gram in set(grams)}
    keys = [(hash_by_gram[gram], -position) for position, gram in enumerate(grams)]
    starts = range(max(len(keys) - window_size + 1, 1) if keys else 0)
    window_minima = {min(keys[start : start + window_size]) for start in starts}
    return sorted((-neg_position, value) for value, neg_position in window_minima)


def compute_fingerprints(text, gram_size, window_size):
    hashes, positions = winnow(text, WinnowingConfig(gram_size, window_size))
    return list(zip(positions.tolist(), hashes.tolist()))


@settings(deadline=None, max_examples=300)
@given(st.text("ab🙂\0", max_size=60), st.integers(1, 6), st.integers(1, 9))
def test_selects_rightmost_minimum_of_each_window(text, gram_size, window_size):
    assert compute_fingerprints(
        text, gram_size, window_size
    ) == brute_force_fingerprints(text, gram_size, window_size)


def test_segmenting_long_text_does_not_change_fingerprints():
    text = "".join(random.Random(0).choices("abc", k=150_000))
    assert compute_fingerprints(text, 5, 11) == brute_force_fingerprints(text, 5, 11)


def test_detects_shared_passage_of_guaranteed_length_in_every_document(spark):
    rng = random.Random(0)
    length = WinnowingConfig().guarantee
    passage = "".join(rng.choices("0123456789", k=length))
    rows = [
        (
            n,
            " ".join(generate_words(rng, n))
            + passage
            + " ".join(generate_words(rng, 9)),
        )
        for n in range(40)
    ]
    doc_fingerprints = [set() for _ in rows]
    for doc_id, position, value in collect_rows(
        build_fingerprint_index(create_documents_df(spark, rows))
    ):
        doc_fingerprints[doc_id].add((position - rows[doc_id][1].index(passage), value))
    assert any(
        0 <= offset < length for offset, _ in set.intersection(*doc_fingerprints)
    )


def test_jaccard_similarity_approximates_text_overlap(spark):
    rng = random.Random(0)
    first, second, third = (" ".join(generate_words(rng, 3_000)) for _ in range(3))
    rows = list(enumerate([first + second, first + third, third, None]))
    similarity_col = jaccard_similarity(
        fingerprint("text"), fingerprint(lit(first + second))
    )
    assert dict(
        collect_rows(create_documents_df(spark, rows), "doc_id", similarity_col)
    ) == pytest.approx({0: 1, 1: 1 / 3, 2: 0, 3: 0}, abs=0.03)


def test_handles_edge_case_rows(spark):
    fingerprint_col = fingerprint("text")
    assert_same_rows(
        collect_rows(
            create_documents_df(spark, EDGE_CASE_ROWS),
            "doc_id",
            format_fingerprint(fingerprint_col),
            jaccard_similarity(fingerprint_col, fingerprint_col),
        ),
        [
            (
                doc_id,
                " ".join(
                    f"{value:X}"
                    for _, value in brute_force_fingerprints(text or "", 16, 25)
                ),
                1.0,
            )
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert build_fingerprint_index(create_documents_df(spark, [])).isEmpty()
