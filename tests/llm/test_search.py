"""Test BM25 search against a brute-force reference that scores every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from session_signals.llm import queries
from session_signals.llm.block_max import BLOCK_DOCUMENTS, QueryGroup, Shard, TopK
from session_signals.llm.search import Bm25, SearchIndex, build_index
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_words


def terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower()))


def brute_force_search(rows, query_rows, k, k1=1.2, b=0.75):
    docs = [(doc_id, terms(text)) for doc_id, text in rows if doc_id is not None]
    avg_length = sum(counts.total() for _, counts in docs) / len(docs)
    length_norms = [
        k1 * (1 - b + b * counts.total() / avg_length) for _, counts in docs
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def score(query, counts, norm):
        shared_terms = query.keys() & counts.keys()
        return sum(
            query[t] * idf[t] * counts[t] * (k1 + 1) / (counts[t] + norm)
            for t in shared_terms
        )

    hits = []
    for query_id, query in (
        (n, terms(text)) for n, text in query_rows if n is not None
    ):
        scored = [
            (-round(score(query, c, norm), 6), n)
            for (n, c), norm in zip(docs, length_norms)
        ]
        top_hits = [hit for hit in sorted(scored)[:k] if hit[0] < 0]
        hits += [
            (query_id, rank, n, -value)
            for rank, (value, n) in enumerate(top_hits, start=1)
        ]
    return hits


def create_queries_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "query_id")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, rng.randint(1, 150))) for _ in range(1_200)]
    texts += texts[:1] * 300
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("parts", "per_shard", "block_bytes"), [(1, 4096, 2**26), (20, 30, 2**16)]
)
def test_hits_are_exact_regardless_of_partitioning(
    spark, rows, parts, per_shard, block_bytes
):
    query_rows = [*rows[:1_500:20], *EDGE_CASE_ROWS, (-9, "unheard")]
    index = build_index(
        create_documents_df(spark, rows).repartition(parts), shard_documents=per_shard
    )
    hits_df = index.search(
        create_queries_df(spark, query_rows), k=5, block_bytes=block_bytes
    )
    assert_same_rows(collect_rows(hits_df), brute_force_search(rows, query_rows, 5))


def test_saved_index_supports_custom_bm25_parameters(spark, tmp_path):
    rows = [(1, "red fox"), (2, "red, red hen"), (3, "blue")]
    build_index(create_documents_df(spark, rows), str(tmp_path / "index"))
    index = SearchIndex(spark, str(tmp_path / "index"))
    hits_df = index.search(
        create_queries_df(spark, [(7, "RED")]), k=100, bm25=Bm25(k1=2.0, b=0.3)
    )
    assert_same_rows(
        collect_rows(hits_df), brute_force_search(rows, [(7, "red")], 100, 2.0, 0.3)
    )
    assert index.search(create_queries_df(spark, [])).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_index_without_terms_returns_no_hits(spark, rows):
    assert (
        build_index(create_documents_df(spark, rows))
        .search(create_queries_df(spark, [(1, "any")]))
        .isEmpty()
    )


def test_skips_blocks_below_score_threshold():
    n_docs = 50 * BLOCK_DOCUMENTS
    impacts = np.full(n_docs, 0.5)
    impacts[[3, n_docs - 1]] = 1.0, 2.0
    one = np.array([1])
    shard = Shard(
        np.arange(n_docs), one, np.array([n_docs]), np.arange(n_docs), impacts
    )
    top_k = TopK(1, floors=np.zeros(1))
    n_scanned = shard.search(
        QueryGroup(one, one, one - 1, one, one, np.array([3.0])), top_k
    )
    assert n_scanned == 2 and [array.tolist() for array in top_k.hits()] == [
        [0],
        [n_docs - 1],
        [6.0],
    ]


def test_skips_blocks_whose_term_maxima_are_in_different_documents():
    n_docs = 20 * BLOCK_DOCUMENTS
    term_ids = np.arange(8)
    impacts = (np.arange(n_docs) % len(term_ids) == term_ids[:, None]).astype(float)
    impacts[:, 700] = 1.0
    postings = impacts.nonzero()
    shard = Shard(
        np.arange(n_docs),
        term_ids,
        (impacts > 0).sum(axis=1),
        postings[1],
        impacts[postings],
    )
    ones = np.ones_like(term_ids)
    top_k = TopK(1, floors=np.array([3.0]))
    n_scanned = shard.search(
        QueryGroup(ones[:1], np.array([8]), term_ids, ones, term_ids, ones * 1.0), top_k
    )
    assert n_scanned == 1 and [array.tolist() for array in top_k.hits()] == [
        [0],
        [700],
        [8.0],
    ]


def test_small_input_partitions_are_merged_into_one_shard(spark, rows):
    index = build_index(create_documents_df(spark, rows[:1_500]).repartition(20))
    assert collect_rows(index.shards, "n_documents") == [(1_500,)]


def test_shards_by_language_and_returns_exact_hits(spark):
    # Two synthetic languages, identified by the last letter of each word, plus some mixed texts.
    rng = random.Random(0)
    languages = ["x", "y"] * 300 + ["xy"] * 10
    rows = [
        (
            doc_id,
            " ".join(
                word + rng.choice(language)
                for word in generate_words(rng, rng.randint(40, 150))
            ),
        )
        for doc_id, language in enumerate(languages)
    ]
    index = build_index(create_documents_df(spark, rows), shard_documents=64)
    for (ids,) in collect_rows(index.shards, "doc_ids"):
        assert len({languages[doc_id] for doc_id in np.frombuffer(ids, np.int64)}) == 1
    hits_df = index.search(create_queries_df(spark, rows[::3]), k=3)
    assert_same_rows(collect_rows(hits_df), brute_force_search(rows, rows[::3], 3))


@pytest.mark.parametrize("shares", [(0.002, 0.05), (0.5, 1), (0.002, 1)])
def test_shard_search_matches_matrix_product_across_posting_list_lengths(shares):
    rng = np.random.default_rng(0)
    n_docs = 5 * BLOCK_DOCUMENTS + 7
    vocab_size = 3_000
    k = 3
    impacts = rng.random((vocab_size, n_docs))
    impacts *= (
        rng.random((vocab_size, n_docs)) < np.geomspace(*shares, vocab_size)[:, None]
    )
    counts = rng.integers(1, 4, (40, vocab_size + 20))
    counts *= rng.random(counts.shape) < rng.choice([0, 0.001, 0.1, 1], (40, 1))

    ids = np.arange(n_docs)
    term_ids = np.arange(vocab_size + 20)
    postings = impacts.nonzero()
    entries = counts.nonzero()
    shard = Shard(
        ids,
        term_ids[:vocab_size],
        (impacts > 0).sum(axis=1),
        postings[1],
        impacts[postings],
    )
    query_arrays = (
        (counts > 0).sum(axis=1),
        entries[1],
        counts[entries],
        term_ids,
        np.ones(len(term_ids)),
    )
    top_k = TopK(k, floors=np.zeros(len(counts)))
    shard.search(QueryGroup(np.arange(len(counts)), *query_arrays), top_k)

    scores = counts[:, :vocab_size] @ impacts
    top_docs = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected = [
        (query, n)
        for query, row in enumerate(top_docs)
        for n in row
        if scores[query, n] > 0
    ]
    query_indices, doc_ids, hit_scores = top_k.hits()
    assert list(zip(query_indices, doc_ids)) == expected
    assert hit_scores == pytest.approx(scores[query_indices, doc_ids], abs=1e-6)


def test_similar_documents_query_on_sample_tables(spark, sample_tables):
    texts = collect_rows(queries.read_documents(spark, sample_tables), "doc_id", "text")
    expected = brute_force_search(texts, [row for row in texts if row[0] % 20 == 0], 10)
    assert_same_rows(
        collect_rows(queries.similar_documents(spark, sample_tables)), expected
    )
