"""Byte-level BPE encoding and decoding using a token ranks file."""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, flatten, sort_array, struct

from session_signals.llm import arrays
from session_signals.llm.chunks import ChunkBoundaries, Chunking, split_at_boundaries
from session_signals.workers import get_or_create_per_process

# Pre-tokenisation regex. Each match is encoded independently, and the pattern has no lookbehind.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken's regex engine overflows its stack on a pre-token of about a million characters.
_SAFE_CHARS = 100_000


def encode_documents(
    docs: DataFrame, ranks_path: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each document, without special tokens.

    Long documents are pre-tokenised in parallel as overlapping chunks and split where adjacent
    chunks agree on a boundary. The resulting segments are encoded separately, so no single task has
    to encode an entire long document.

    Each input row produces one output row, even if its id is null or duplicated. Null or empty text
    produces no token ids. ``ranks_path`` must be readable from every executor.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            ids = _get_codec(ranks_path).encode(block["text"].to_pylist())
            yield block.drop_columns("text").append_column("ids", ids)

    short_docs, segments = split_at_boundaries(docs, pre_token_boundaries, chunking)
    sorted_segments = sort_array(collect_list(struct("chunk", "ids")))
    encoded_long_docs = (
        segments.select("row", "doc_id", "chunk", "text")
        .mapInArrow(encode_batches, "row long, doc_id long, chunk long, ids array<int>")
        .groupBy("row", "doc_id")
        .agg(flatten(sorted_segments["ids"]).alias("ids"))
    )
    return short_docs.mapInArrow(encode_batches, "doc_id long, ids array<int>").union(
        encoded_long_docs.drop("row")
    )


def decode(ids: Column | str, ranks_path: str) -> Column:
    """Decode an array of token ids into the tokens' concatenated raw bytes.

    The result may not be valid UTF-8 if the ids are a slice of a longer sequence. Returns null if
    the array is null, contains a null, or contains an id missing from the ranks file.
    """

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        blocks = arrays.slice_by_weight(lengths, arrays.BLOCK_BYTES)
        return pa.concat_arrays(
            [_get_codec(ranks_path).decode(id_lists[rows]) for rows in blocks]
        )

    return decode_ids(ids)


def pre_token_boundaries(text: str) -> ChunkBoundaries:
    """Return the pre-token end offsets at which the text can be split safely.

    Offsets after whitespace are excluded, because how a whitespace run is tokenised depends on the
    text that follows it.
    """
    pre_tokens = regex.findall(SPLIT_PATTERN, text)
    end_offsets = np.cumsum(
        [len(pre_token) for pre_token in pre_tokens], dtype=np.int64
    )
    safe_indices = np.flatnonzero(
        [not pre_token[-1].isspace() for pre_token in pre_tokens]
    )
    return ChunkBoundaries(
        end_offsets[safe_indices],
        safe_indices + 1,
        np.zeros_like(safe_indices),
        len(pre_tokens),
    )


class _ByteBpeCodec:
    def __init__(self, ranks_path: str) -> None:
        self._path = Path(ranks_path)

    def _ranks(self) -> dict[bytes, int]:
        fields = self._path.read_bytes().split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    def _merger(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self._path.stem,
            pat_str=pattern,
            mergeable_ranks=self._ranks(),
            special_tokens={},
        )

    @cached_property
    def _text_merger(self) -> tiktoken.Encoding:
        return self._merger(SPLIT_PATTERN)

    @cached_property
    def _pre_token_merger(self) -> tiktoken.Encoding:
        return self._merger(r"(?s).+")

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. The last entry is a null sentinel for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks().items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )

    def _encode_piece(self, text: str) -> np.ndarray:
        if len(text) <= _SAFE_CHARS:
            return self._text_merger.encode_to_numpy(text, disallowed_special=())
        id_lists = map(
            self._pre_token_merger.encode_ordinary, regex.findall(SPLIT_PATTERN, text)
        )
        return np.fromiter(
            (token_id for ids in id_lists for token_id in ids), np.uint32
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        id_lists = [self._encode_piece(text) for text in texts]
        offsets = arrays.lengths_to_offsets([len(ids) for ids in id_lists])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(id_lists).view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def _get_codec(ranks_path: str) -> _ByteBpeCodec:
    return get_or_create_per_process(
        ("token ranks", ranks_path), lambda: _ByteBpeCodec(ranks_path)
    )
