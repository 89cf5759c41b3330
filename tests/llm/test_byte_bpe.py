"""Tests comparing byte-level BPE with a brute-force encoder and with unchunked encoding."""

import base64
import hashlib
from itertools import pairwise
from math import inf
from pathlib import Path

import pytest
import regex
import tiktoken

from session_signals.llm import queries
from session_signals.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode_documents,
    pre_token_boundaries,
)
from session_signals.llm.chunks import Chunking, split_at_boundaries
from session_signals.llm.vocabularies import resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_edge_case_texts,
)

RANKS_PATH = resolve_tokenizer_path(queries.BYTE_RANKS)
LINES = map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
RANKS = {base64.b64decode(token): int(rank) for token, rank in LINES}
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TINY_CHUNKING = Chunking(chars=40, overlap=16)


def brute_force_ids(text):
    ids = []
    for pre_token in regex.findall(SPLIT_PATTERN, text or ""):
        parts = [bytes([byte]) for byte in pre_token.encode()]
        while (
            min(
                ranks := [RANKS.get(a + b, inf) for a, b in pairwise(parts)],
                default=inf,
            )
            < inf
        ):
            merge_idx = ranks.index(min(ranks))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        ids += [RANKS[part] for part in parts]
    return ids


def round_trip(spark, rows, *chunking):
    encoded_df = encode_documents(
        create_documents_df(spark, rows), RANKS_PATH, *chunking
    )
    return collect_rows(encoded_df, "doc_id", "ids", decode("ids", RANKS_PATH))


def test_chunked_encoding_matches_unchunked_encoding(spark, as_if_large):
    unsplittable_texts = ["x" * 300, "a" + " " * 300 + "b", "'" * 99 + "s" + "'s" * 99]
    rows = list(enumerate(generate_edge_case_texts(300, 250) + unsplittable_texts))
    expected = [(doc_id, brute_force_ids(text), text.encode()) for doc_id, text in rows]
    assert_same_rows(round_trip(spark, rows, TINY_CHUNKING), expected)


def test_encodes_each_edge_case_row_once(spark):
    rows = [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-1], (None, EDGE_CASE_ROWS[-1][1])]
    expected = [
        (doc_id, brute_force_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(round_trip(spark, rows), expected)
    assert round_trip(spark, []) == []


def test_encodes_million_character_pre_token(spark):
    text = "a" + " " * 1_100_000 + "b"
    expected = [RANKS[b"a"], *[RANKS[b" "]] * 1_099_999, RANKS[b" b"]]
    assert round_trip(spark, [(1, text)], Chunking(2**19, 2**19)) == [
        (1, expected, text.encode())
    ]


def test_splits_long_text_into_bounded_chunks(spark):
    docs_df = create_documents_df(spark, [(1, "one two three " * 100)])
    unsplit_df, chunks_df = split_at_boundaries(
        docs_df, pre_token_boundaries, TINY_CHUNKING
    )
    chunks = [text for _, text in sorted(collect_rows(chunks_df, "chunk", "text"))]
    assert unsplit_df.isEmpty() and "".join(chunks) == "one two three " * 100
    assert max(map(len, chunks)) <= TINY_CHUNKING.chars + TINY_CHUNKING.overlap


def test_decode_preserves_partial_characters_and_returns_null_for_invalid_ids(spark):
    id_lists = [[RANKS[b"\xe6"]], [], None, [1, None], [-5], [10**6]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded = dict(collect_rows(df, "n", decode("ids", RANKS_PATH)))
    assert [decoded[n] for n in range(6)] == [b"\xe6", b"", None, None, None, None]


def test_rejects_overlap_larger_than_chunk_size():
    with pytest.raises(ValueError, match="overlap"):
        Chunking(chars=100, overlap=101)


def test_query_matches_tiktoken_on_sample_tables(spark, sample_tables):
    def compute_digests(text):
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        parts = " ".join(map(str, ids)), text
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    rows = collect_rows(queries.read_documents(spark, sample_tables), "doc_id", "text")
    assert_same_rows(
        collect_rows(queries.byte_bpe_round_trip(spark, sample_tables)),
        [(doc_id, *compute_digests(text)) for doc_id, text in rows],
    )
