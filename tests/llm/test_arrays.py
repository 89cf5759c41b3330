import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from session_signals.llm import arrays
from session_signals.llm.texts import select_id_and_text, split_terms, split_words
from tests.helpers import collect_rows

FRAGMENTS = st.sampled_from(["a", "é", "\0", " ", "\n", " ", "x" * 7, "y" * 63])


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    hashes, counts = split_words(pa.array(texts))
    assert counts.tolist() == list(map(len, words))
    all_words = [word for doc_words in words for word in doc_words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_split_terms_ignores_unicode_case_and_punctuation():
    hashes, counts = split_terms(pa.array(["“Élan”—ÉLAN, 42!", "élan élan 42"]))
    assert counts.tolist() == [3, 3] and hashes[:3].tolist() == hashes[3:].tolist()


def test_slice_by_weight_isolates_oversized_row():
    slices = arrays.slice_by_weight(np.array([1, 2, 9, 0, 3]), 3)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5)]


def test_iter_groups_handles_groups_spanning_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    groups = arrays.iter_groups(batches, ["key"])
    assert [group["key"].to_pylist() for group in groups] == [[1], [2, 2, 2], [3]]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_rows(select_id_and_text(malformed_df)) == [(1, "a�b")]
