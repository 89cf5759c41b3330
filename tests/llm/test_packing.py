"""Test sequence packing against a linear first-fit reference and by reconstructing documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from session_signals.llm import queries
from session_signals.llm.packing import (
    build_sequences,
    tokenize_into_pieces,
    first_fit,
    pack_pieces,
)
from session_signals.llm.vocabularies import resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_words

TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*TOKENIZER.encode(text or "").ids, 1]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity], len(ids)


@given(st.lists(st.integers(0, 20)))
def test_first_fit_matches_linear_search(lengths):
    bin_usage, expected = [0] * len(lengths), []
    for length in lengths:
        first_bin = next(
            index for index, used in enumerate(bin_usage) if used + length <= 20
        )
        expected.append((first_bin, bin_usage[first_bin]))
        bin_usage[first_bin] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packs_longest_pieces_first(spark):
    pieces_df = spark.createDataFrame([(3,), (2,), (7,), (8,)], "length long")
    placements = sorted(collect_rows(pack_pieces(pieces_df, capacity=10)))
    assert placements == [(2, 0, 8), (3, 1, 7), (7, 1, 0), (8, 0, 0)]


def test_sequences_contain_each_document_exactly_once(spark, as_if_large):
    rng = random.Random(0)
    rows = [(n, " ".join(generate_words(rng, rng.randint(0, 60)))) for n in range(300)]
    rows += [*EDGE_CASE_ROWS, (900, "a " * 63), (901, "a " * 64)]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), TOKENIZER_PATH, end_id=1, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, group_size=100)

    piece_counts = Counter()
    for _, data, n_tokens, parts in collect_rows(
        build_sequences(packed_df, pad_id=7, capacity=64)
    ):
        ids, offset = np.frombuffer(data, "<u4").tolist(), 0
        for part in parts:
            assert part["offset"] == offset
            piece_counts[part["doc_id"], *ids[offset : offset + part["length"]]] += 1
            offset += part["length"]
        assert offset == n_tokens <= 64
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [7] * (64 - offset))
    assert piece_counts == Counter(
        (doc_id, *ids) for doc_id, _, ids, _ in expected_pieces(rows, 64)
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, [(1, "a b c")]), TOKENIZER_PATH, end_id=1
    )
    assert collect_rows(
        build_sequences(pack_pieces(pieces_df), pad_id=0), F.length("ids")
    ) == [(16,)]


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces_df = spark.range(2_000).select(
        lit(1).alias("doc_id"), lit(1).alias("length")
    )
    sizes = Counter(collect_rows(pack_pieces(pieces_df, group_size=200), "sequence_id"))
    assert len(sizes) == 10 and max(sizes.values()) < 300


def test_handles_edge_case_columns_and_lengths(spark):
    stale_offset_df = create_documents_df(spark, [(1, "a")]).withColumn(
        "offset", lit("stale")
    )
    packed_df = pack_pieces(
        stale_offset_df.withColumn("length", lit(None).cast("long"))
    )
    assert collect_rows(packed_df, "piece", "lot", "length", "offset") == [
        ("extra", "extra", None, 0)
    ]
    assert pack_pieces(
        queries.build_checksummed_pieces(create_documents_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([11], 10)


def test_packed_pieces_query_on_sample_tables(spark, sample_tables):
    texts = collect_rows(queries.read_documents(spark, sample_tables), "doc_id", "text")
    packed_rows = collect_rows(queries.packed_pieces(spark, sample_tables))
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), total)
            for doc_id, start, ids, total in expected_pieces(texts, 2048)
        ],
    )
    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        packed_rows, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )
