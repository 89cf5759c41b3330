"""Tokenizer wrappers for Spark tasks: ``.json`` (tokenizers) and ``.model`` (sentencepiece)."""

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from session_signals.llm import arrays
from session_signals.llm.chunks import ChunkBoundaries
from session_signals.workers import get_or_create_per_process

ENCODE_BLOCK_BYTES = 4 * 2**20

_WORD_CACHE_BYTES = 64 * 2**20
_LIBRARY_BLOCK_BYTES = 2**16
_TOKEN_IDS_TYPE = pa.large_list(pa.int32())

# Normalizers that never act across whitespace, and pre-tokenizers that split on it and drop it.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the file's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    When the cache exceeds ``max_bytes``, the least frequently used words are evicted.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = _WORD_CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        arrays.release_memory()
        return pa.LargeListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the given distinct words, adding any missing ones."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _forget(self) -> None:
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
        )
        most_used = np.argsort(-self._uses, kind="stable")
        retained = np.sort(
            most_used[np.cumsum(sizes[most_used] + 16) <= self._max_bytes // 2]
        )
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained] // 2


class JsonTokenizer:
    """Wraps a ``tokenizers`` file, without truncation, padding or added special tokens."""

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        can_cache_words = _encodes_words_independently(
            json.loads(self._library.to_str())
        )
        self.encode = (
            CachedWordEncoder(self._encode) if can_cache_words else self._encode
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        def encode_block(block: list[str]) -> list[list[int]]:
            encodings = self._library.encode_batch_fast(block, add_special_tokens=False)
            return [encoding.ids for encoding in encodings]

        return _encode_in_blocks(encode_block, texts)

    def boundaries(self, text: str) -> ChunkBoundaries:
        """Return stable split points between pre-tokens, which the model encodes independently."""
        encoding = self._library.encode(text, add_special_tokens=False)
        return _find_token_boundaries(
            encoding.ids, encoding.offsets, np.diff(encoding.word_ids) != 0
        )


class SentencePieceTokenizer:
    """Wraps a ``sentencepiece`` model, without BOS or EOS tokens."""

    def __init__(self, path: str) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_file=path)

    @cached_property
    def _pieces(self) -> list[str]:
        """The piece string for each token ID, empty for byte tokens and the unknown token."""
        model = self._library
        return [
            (
                ""
                if model.is_byte(token) or model.is_unknown(token)
                else model.id_to_piece(token)
            )
            for token in range(len(model))
        ]

    @cached_property
    def _joinable(self) -> set[tuple[str, str]]:
        return {pair for piece in self._pieces for pair in pairwise(piece)}

    def encode(self, texts: pa.Array) -> pa.Array:
        return _encode_in_blocks(
            lambda block: self._library.encode(block, num_threads=1), texts
        )

    def boundaries(self, text: str) -> ChunkBoundaries:
        """Return stable split points between characters that are not adjacent in any piece."""
        encoded = self._library.encode(text, return_type="offset_mapping")
        is_stable = [
            bool(left and right) and (left[-1], right[0]) not in self._joinable
            for left, right in pairwise(self._pieces[token] for token in encoded["ids"])
        ]
        return _find_token_boundaries(
            encoded["ids"], encoded["offsets"], np.array(is_stable, bool)
        )


def load_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a tokenizer, cached per process. Its ``encode`` maps texts to lists of token IDs."""
    tokenizer_cls = SentencePieceTokenizer if path.endswith(".model") else JsonTokenizer
    return get_or_create_per_process(("tokenizer", path), lambda: tokenizer_cls(path))


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]]) if config[section] else []
        )

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        first in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            [token["content"]] == token["content"].split()
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _encode_in_blocks(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.Array:
    blocks = arrays.slice_by_text_bytes(texts, _LIBRARY_BLOCK_BYTES)
    encoded = [
        pa.array(encode(texts[rows].to_pylist()), _TOKEN_IDS_TYPE) for rows in blocks
    ]
    return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()


def _find_token_boundaries(
    ids: Sequence[int], offsets: Sequence[tuple[int, int]], is_stable: np.ndarray
) -> ChunkBoundaries:
    """Return the stable token boundaries that do not split a character.

    Each boundary carries a hash of the token IDs on either side of it.
    """
    ids, (starts, ends) = (
        np.array(ids, np.uint64),
        np.array(offsets, np.int64).reshape(-1, 2).T,
    )
    indices = (
        np.flatnonzero(
            is_stable & (ends[:-1] <= starts[1:]) & (starts[:-1] < starts[1:])
        )
        + 1
    )
    hashes = arrays.mix64(ids[indices - 1] << 32 | ids[indices]) >> 32
    return ChunkBoundaries(starts[indices], indices, hashes.view(np.int64), len(ids))
