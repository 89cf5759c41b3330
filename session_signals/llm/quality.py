"""A quality classifier on learned subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Words, word bigrams and the character n-grams of each word are hashed to the rows of an embedding
matrix. A document is represented by the mean of its embeddings, from which a softmax layer predicts
the label. Case and punctuation are preserved because they are strong quality signals.

Training uses parallel stochastic gradient descent (Zinkevich et al., 2010): in each epoch, every
shard of the sample trains its own copy of the model, and the copies are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from session_signals.llm import arrays
from session_signals.llm.labels import join_labels
from session_signals.llm.texts import join_with_spaces, split_words, sanitize_text
from session_signals.sources.scratch import materialize

_NUM_CLASSES = 2
_NUM_MODEL_PARTS = 64
_CHAR_BATCH_SIZE = 2**18
_CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_documents`` limits the sample of labelled documents, which are not truncated. A shard with
    fewer than ``min_steps`` documents makes several passes over them per epoch.
    """

    max_documents: int = 12_000
    documents_per_shard: int = 2_000
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.2
    bucket_bits: int = 18
    dimensions: int = 8
    character_orders: tuple[int, ...] = (3, 4, 5)
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    The softmax layer's logits are linear in the embeddings, so they are precomputed. This leaves
    one value per bucket, its log-odds for label 1. A document's log-odds are the mean over its
    features.
    """

    log_odds: Broadcast
    training: TrainingConfig

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the whole text. A null or blank text scores 0."""
        log_odds, training = self.log_odds, self.training

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            sums, counts = np.zeros((2, len(texts)))
            for row_slice in arrays.slice_by_text_bytes(texts):
                for buckets, doc_indices in _extract_features(
                    texts[row_slice], training
                ):
                    sums[row_slice] += np.bincount(
                        doc_indices, log_odds.value[buckets], len(sums[row_slice])
                    )
                    counts[row_slice] += np.bincount(
                        doc_indices, minlength=len(sums[row_slice])
                    )
            probabilities = (1 + np.tanh(sums / np.maximum(counts, 1) / 2)) / 2
            return pa.array(np.where(counts > 0, probabilities, 0.0))

        return quality_score(sanitize_text(text))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the classifier on a sample of at most ``training.max_documents`` labelled documents.

    If the sample is empty, every non-blank text scores 0.5. See ``join_labels`` for how unexpected
    labels are handled.
    """
    sample = join_labels(docs, labels, column, training.max_documents)
    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = materialize(sample)
    sample_size = sample.count()
    num_shards = max(1, ceil(sample_size / training.documents_per_shard))
    shard_id = pmod(F.hash("doc_id"), lit(num_shards))
    sample = sample.repartitionById(num_shards, shard_id).sortWithinPartitions(
        xxhash64("doc_id")
    )
    sample = materialize(sample)
    num_passes = ceil(training.min_steps * num_shards / max(sample_size, 1))

    # Store the softmax layer's rows after the embeddings so that one matrix holds the whole model.
    weights = np.zeros(
        (2**training.bucket_bits + _NUM_CLASSES, training.dimensions), np.float32
    )
    rng = np.random.default_rng(training.seed)
    weights[-_NUM_CLASSES:] = rng.normal(
        0, training.dimensions**-0.5, weights[-_NUM_CLASSES:].shape
    )
    for epoch in range(training.epochs if sample_size else 0):
        weights = _train_epoch(sample, weights, training, epoch, num_passes)
    log_odds = weights[:-_NUM_CLASSES].astype(float) @ (weights[-1] - weights[-2])
    return QualityModel(docs.sparkSession.sparkContext.broadcast(log_odds), training)


def _extract_features(
    texts: pa.Array, training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and document index of every occurrence, for each feature type."""
    hashes, word_counts = split_words(texts)
    doc_indices = arrays.lengths_to_run_ids(word_counts)
    shift = 64 - training.bucket_bits
    yield (hashes >> shift).view(np.int64), doc_indices
    # A bigram is hashed as the difference of its word hashes, so all doubled words share one
    # embedding, including those not seen in training.
    same_doc = doc_indices[1:] == doc_indices[:-1]
    yield (np.diff(hashes)[same_doc] >> shift).view(np.int64), doc_indices[1:][same_doc]

    code_points = np.frombuffer(
        join_with_spaces(texts).decode().encode("utf-32-le"), np.uint32
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
    for start in range(0, len(code_points), _CHAR_BATCH_SIZE):
        doc_indices = arrays.lengths_to_run_ids(
            np.diff(offsets.clip(start, start + _CHAR_BATCH_SIZE))
        )
        for ngram_hashes, positions in _hash_char_ngrams(
            code_points[start:], len(doc_indices), training.character_orders
        ):
            yield (ngram_hashes >> 32 - training.bucket_bits).astype(
                np.int64
            ), doc_indices[positions]


def _hash_char_ngrams(
    code_points: np.ndarray, count: int, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per order, the hashes and positions of n-grams starting in the first ``count`` characters.

    Spaces act as word boundary markers, so n-grams with an interior space are skipped.
    """
    max_order = max(orders, default=0)
    code_points = code_points[: count + max_order]
    hashes = code_points * _CHAR_HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    for order in range(2, max_order + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[order - 1 :]
        ) * _CHAR_HASH_MULTIPLIER
        within_word = within_word[:-1]
        if order in orders:
            positions = np.flatnonzero(within_word[:count])
            yield hashes[positions], positions
        within_word &= code_points[order - 1 :] != ord(" ")


def _build_examples(block: pa.RecordBatch, training: TrainingConfig) -> list[tuple]:
    """Return (distinct buckets, relative frequencies, label) for each text that has features."""
    bits = training.bucket_bits
    features = _extract_features(block["text"], training)
    if len(block) > 1:
        keys = [doc_indices << bits | buckets for buckets, doc_indices in features]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    else:
        # A single-row block may hold a very large text, so count its features incrementally.
        counts = sum(np.bincount(buckets, minlength=2**bits) for buckets, _ in features)
        keys, counts = np.flatnonzero(counts), counts[counts > 0]
    offsets = keys.searchsorted(np.arange(len(block) + 1) << bits)
    buckets, counts = keys & 2**bits - 1, counts.astype(np.float32)
    return [
        (buckets[start:end], counts[start:end] / counts[start:end].sum(), label)
        for (start, end), label in zip(pairwise(offsets), block["label"].to_pylist())
        if end > start
    ]


def _step(
    weights: np.ndarray,
    buckets: np.ndarray,
    frequencies: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place with one SGD step on a single document's cross-entropy loss."""
    embeddings = weights.take(buckets, axis=0)
    softmax_layer = weights[-_NUM_CLASSES:]
    mean = frequencies @ embeddings
    logits = softmax_layer @ mean
    errors = np.exp(logits - logits.max())
    errors /= errors.sum()
    errors[label] -= 1
    # Divide by the sum of squared frequencies so the mean's step size is independent of document length.
    scaled_gradient = (
        errors @ softmax_layer * (learning_rate / (frequencies @ frequencies))
    )
    weights[buckets] = embeddings - np.outer(frequencies, scaled_gradient)
    softmax_layer -= np.outer(errors, mean) * (learning_rate / (1 + mean @ mean))


def _train_epoch(
    sample: DataFrame,
    initial_weights: np.ndarray,
    training: TrainingConfig,
    epoch: int,
    num_passes: int,
) -> np.ndarray:
    """Train one model per shard and return their weighted mean, computed in parts on the executors."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(initial_weights)
    learning_rate = training.learning_rate * (1 - epoch / training.epochs)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = broadcast_weights.value.copy()
        num_docs = 0
        rng = np.random.default_rng([training.seed, epoch])
        for block in arrays.iter_text_blocks(batches):
            examples = _build_examples(block, training)
            for _ in range(num_passes):
                for index in rng.permutation(len(examples)):
                    _step(weights, *examples[index], learning_rate)
            num_docs += len(block)
        for part, rows in enumerate(
            np.array_split(weights, _NUM_MODEL_PARTS) if num_docs else []
        ):
            yield pa.record_batch(
                {"part": [part], "weights": [rows.tobytes()], "seen": [num_docs]}
            )

    def average_weights(shard_parts: pa.Table) -> pa.Table:
        weights = [
            np.frombuffer(buffer, np.float32)
            for buffer in shard_parts["weights"].to_pylist()
        ]
        mean = np.average(
            weights, axis=0, weights=shard_parts["seen"].to_numpy()
        ).astype(np.float32)
        return pa.table({"part": shard_parts["part"][:1], "weights": [mean.tobytes()]})

    shard_parts_df = sample.mapInArrow(
        train_shard, "part long, weights binary, seen long"
    )
    averaged_parts = (
        shard_parts_df.groupBy("part")
        .applyInArrow(average_weights, "part long, weights binary")
        .toArrow()
    )
    broadcast_weights.destroy()
    weight_bytes = b"".join(averaged_parts.sort_by("part")["weights"].to_pylist())
    return np.frombuffer(weight_bytes, np.float32).reshape(initial_weights.shape)
