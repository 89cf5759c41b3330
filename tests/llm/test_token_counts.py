"""Test token counts against full-text encoding by the underlying tokenizer libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from session_signals.llm import queries
from session_signals.llm.chunks import Chunking
from session_signals.llm.token_counts import count_tokens
from session_signals.llm.vocabularies import (
    CachedWordEncoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    create_documents_df,
    generate_edge_case_texts,
)

WORD_TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_TOKENIZER)
WORD_TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_PATH)


def reference_token_counts(path, rows):
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = Tokenizer.from_file(path).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    unsplittable_texts = ["ab" * 300, "a" + " " * 500 + "b", "e" + "̖" * 200 + "́ end"]
    rows = list(enumerate(generate_edge_case_texts(300, 400) + unsplittable_texts))
    path = resolve_tokenizer_path(name)
    counts_df = count_tokens(
        create_documents_df(spark, rows), path, Chunking(chars=100, overlap=64)
    )
    assert_same_rows(collect_rows(counts_df), reference_token_counts(path, rows))


def test_counts_each_edge_case_row_once(spark, as_if_large):
    rows = [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-1], (None, EDGE_CASE_ROWS[-1][1])]
    counts_df = count_tokens(create_documents_df(spark, rows), WORD_TOKENIZER_PATH)
    assert_same_rows(
        collect_rows(counts_df), reference_token_counts(WORD_TOKENIZER_PATH, rows)
    )
    assert (
        collect_rows(count_tokens(create_documents_df(spark, []), WORD_TOKENIZER_PATH))
        == []
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    encoded = load_tokenizer(WORD_TOKENIZER_PATH).encode(pa.array(texts))
    assert encoded.to_pylist() == [WORD_TOKENIZER.encode(text).ids for text in texts]


def test_word_cache_is_only_used_when_tokenizer_drops_whitespace():
    assert isinstance(load_tokenizer(WORD_TOKENIZER_PATH).encode, CachedWordEncoder)
    assert not isinstance(
        load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json")).encode,
        CachedWordEncoder,
    )


def test_full_cache_evicts_rare_words():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.large_list(pa.int32())
        )

    cached_encoder = CachedWordEncoder(encode, max_bytes=300)
    for number in [*range(100, 200), 150]:
        assert cached_encoder(pa.array([f"common {number}"])).to_pylist() == [[6, 3]]
    assert (cache_misses.count("common"), cache_misses.count("150")) == (1, 2)


def test_token_counts_query_on_sample_tables(spark, sample_tables):
    texts = collect_rows(queries.read_documents(spark, sample_tables), "doc_id", "text")
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(WORD_TOKENIZER_PATH, texts)
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, sample_tables)), expected)
