"""Toxicity scoring based on the likelihood ratio of two Kneser-Ney language models.

One interpolated bigram model is trained on toxic documents and one on ordinary documents. A text's
margin is its toxic minus its ordinary log-likelihood per word, and logistic calibration converts
the margin to a probability.

Independently trained models would differ mostly through sampling noise, on n-grams that happen to
occur in only one class. At both n-gram orders, each class therefore retains only the counts that
significantly exceed what the other class's rate predicts. The remaining counts are pooled and
shared by both classes. Since even toxic text is mostly ordinary language, the toxic model is also
interpolated with the ordinary one.

The bigram, word and context tables are Spark tables of any size. Their most frequent (hot) entries
are also broadcast, so most lookups are resolved map-side. The remaining bigrams are joined to the
tables. Counting and joining run in slices, and each slice releases its temporary files before the
next one starts.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sqrt,
    tanh,
    unhex,
    when,
    xxhash64,
)

from session_signals.llm import arrays
from session_signals.llm.labels import join_labels
from session_signals.llm.texts import split_terms, sanitize_text
from session_signals.operators.skew import broadcast_if_small, join_lookup
from session_signals.sources.scratch import (
    materialize,
    materialize_to_parquet,
    new_scratch_path,
    short_lived_shuffles,
    temporary_scratch,
)

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# Interpolation weight of the toxic estimate when it is mixed with the ordinary one.
TOXIC_WEIGHT = 0.02

_WORD_BITS = 32
_PSEUDOCOUNT = 0.25
_MARGIN_STEPS = 1000
# Standard deviations of the Gaussian priors on the calibration slope and intercept.
_CALIBRATION_PRIORS = np.array([100.0, 10.0])
# Maximum number of 64-bit cells per bitmap. False positives only send more bigrams to the join.
_BITMAP_CELLS = 2**21
_CELL_BITS = 6
# Shuffling bigrams as rows takes several times the disk space of the text, so the work is sliced.
# Counting uses a fixed number of slices. Joining uses up to _JOIN_SLICES, in proportion to the
# fraction of lookups that the broadcast leaves unresolved.
_COUNT_SLICES = 3
_JOIN_SLICES = 8

# Each table's value columns and their defaults for missing keys.
_TABLE_DEFAULTS = {
    "pair": {f"count_{name}": 0.0 for name in CLASSES},
    "context": {
        f"{stat}_{name}": 1.0 for stat in ("total", "backoff") for name in CLASSES
    },
    "word": {f"chance_{name}": 0.0 for name in CLASSES},
}
_COUNTS_SCHEMA = "pair long, ordinary long, toxic long"
_BIGRAM_ARRAY_TYPE = "array<struct<pair:long, repeats:long>>"
_SUMS_SCHEMA = f"words long, ordinary double, toxic double, rare_pairs {_BIGRAM_ARRAY_TYPE}, rare_words {_BIGRAM_ARRAY_TYPE}"


class HotEntries(NamedTuple):
    """A table's most frequent keys (sorted), their values, and a bitmap filter of its other keys.

    ``values`` has one row per value column, with the default as its last entry. ``keys`` holds the
    keys whose weight exceeds ``border``. ``open_share`` estimates the fraction of lookups that hit
    a set bit in the bitmap and so need a join.
    """

    keys: np.ndarray
    values: np.ndarray
    others: np.ndarray
    border: int
    open_share: float

    def __reduce__(self) -> tuple:
        """Compress when pickling, since every executor stores a copy of a broadcast on disk."""
        return _deserialize_hot_entries, (
            zstandard.compress(pickle.dumps(tuple(self))),
        )


def _deserialize_hot_entries(packed: bytes) -> HotEntries:
    return HotEntries(*pickle.loads(zstandard.decompress(packed)))


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and their calibration, as returned by ``fit_toxicity``.

    ``rare_pairs`` holds the bigrams that are not in ``hot``. ``open_shares`` estimates, per table,
    the fraction of a text's bigrams that ``hot`` cannot resolve.
    """

    tables: dict[str, DataFrame]
    hot: Broadcast
    even_chances: list[float]
    rare_pairs: DataFrame
    open_shares: dict[str, float]
    slope: float = 0.0
    intercept: float = 0.0

    def log_likelihoods(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``ordinary`` and ``toxic`` log-likelihood per word.

        Both are 0 if the text is null or has no words.
        """
        return self._means(docs, col("doc_id")).withColumnRenamed("tag", "doc_id")

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that the text is toxic.

        The score is 0 if the text is null or has no words.
        """
        return self.log_likelihoods(docs).select("doc_id", self._score().alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        # Salt the join key with the ID so that duplicate texts do not skew a single task.
        digest = unhex(
            sha2(concat_ws(" ", xxhash64("doc_id"), sanitize_text("text")), 256)
        )
        toxic = (
            self._means(docs, digest).where(self._score() >= threshold).select("tag")
        )
        return docs.join(broadcast_if_small(toxic), digest == toxic["tag"], "left_anti")

    def _score(self) -> Column:
        logit = _likelihood_margin() * self.slope + self.intercept
        has_words = col("toxic") < 0
        return when(has_words, 1 / (1 + exp(-logit))).otherwise(0.0)

    def _means(self, docs: DataFrame, tag: Column) -> DataFrame:
        """Materialize each row's ``tag`` and its mean log-likelihood per word for each class."""
        texts = docs.select(tag.alias("tag"), sanitize_text("text").alias("text"))
        num_slices = math.ceil(min(sum(self.open_shares.values()), 1) * _JOIN_SLICES)
        slice_id = pmod(xxhash64("text"), lit(num_slices))
        slices = (
            [texts.where(slice_id == i) for i in range(num_slices)]
            if num_slices > 1
            else [texts]
        )
        with short_lived_shuffles(docs.sparkSession):
            return reduce(lambda acc, df: acc.union(df), map(self._slice_means, slices))

    def _slice_means(self, texts: DataFrame) -> DataFrame:
        hot, uniform_probs = self.hot, self.even_chances

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in arrays.iter_text_blocks(batches):
                sums = _sum_hot_log_likelihoods(hot.value, uniform_probs, block["text"])
                yield pa.record_batch({"tag": block["tag"]} | sums)

        partials = texts.mapInArrow(
            compute_partial_sums, f"tag {dict(texts.dtypes)['tag']}, {_SUMS_SCHEMA}"
        )
        word_count = greatest("words", lit(1))
        means = [
            ((col(name) + coalesce(f"joined_{name}", lit(0.0))) / word_count).alias(
                name
            )
            for name in CLASSES
        ]
        sums = [F.sum(name).alias(f"joined_{name}") for name in CLASSES]
        with temporary_scratch(texts.sparkSession):
            partials = materialize_to_parquet(
                partials.withColumn("row", monotonically_increasing_id())
            )
            joined = self._pair_gains(partials.select("row", inline("rare_pairs")))
            if self.open_shares["context"] or self.open_shares["word"]:
                unresolved = partials.select("row", inline("rare_words"))
                joined = joined.union(self._joined_likelihoods(unresolved))
            joined = joined.groupBy("row").agg(*sums)
            return materialize(
                partials.join(joined, "row", "left").select("tag", *means)
            )

    def _pair_gains(self, unresolved: DataFrame) -> DataFrame:
        """Return the log-likelihood gain over backoff for bigrams found in ``rare_pairs``."""
        hot, uniform_probs = self.hot, self.even_chances

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bigrams, inverse = np.unique(
                    batch["pair"].to_numpy(), return_inverse=True
                )
                values = {
                    name: arr[inverse]
                    for name, arr in _lookup_hot_entries(hot.value, bigrams)[0].items()
                }
                counts = {
                    column: batch[column].to_numpy()
                    for column in _TABLE_DEFAULTS["pair"]
                }
                full_probs, backoff_probs = (
                    _word_probabilities(v, uniform_probs)
                    for v in (values | counts, values)
                )
                gains = batch["repeats"].to_numpy() * np.log(
                    np.divide(full_probs, backoff_probs)
                )
                yield pa.record_batch({"row": batch["row"]} | dict(zip(CLASSES, gains)))

        matched = unresolved.join(self.rare_pairs, "pair")
        return matched.mapInArrow(
            compute_gains, "row long, ordinary double, toxic double"
        )

    def _joined_likelihoods(self, unresolved: DataFrame) -> DataFrame:
        """Return log-likelihoods for bigrams whose word or context the broadcast cannot resolve."""
        joined = unresolved.join(self.tables["pair"].drop("weight"), "pair", "left")
        for key, key_expr in _bigram_parts().items():
            joined = join_lookup(
                joined.withColumn(key, key_expr), self.tables[key], key, "weight"
            )
        values = {
            column: coalesce(col(column).cast("double"), lit(default))
            for defaults in _TABLE_DEFAULTS.values()
            for column, default in defaults.items()
        }
        probs = zip(CLASSES, _word_probabilities(values, self.even_chances))
        return joined.select(
            "row", *[(col("repeats") * log(p)).alias(n) for n, p in probs]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    deviations: float = 4.0,
    hot_ngrams: int = 1_500_000,
) -> ToxicityModel:
    """Fit and calibrate a model on all labelled documents, counting each bigram once per document.

    A class retains the counts that are more than ``deviations`` standard deviations above what the
    other class predicts. The threshold is doubled for bigrams, which copied passages make bursty.
    Singleton n-grams pass their probability mass to the next lower order, since calibration would
    otherwise run on documents whose every bigram the model has memorized. No other n-grams are
    pruned, regardless of corpus size. At most ``hot_ngrams`` entries per table are broadcast, which
    affects run time but not scores.

    If the labelled documents contain no words, every text scores 0. See ``join_labels`` for how
    irregular labels are handled.
    """
    spark = docs.sparkSession
    examples = join_labels(docs, labels, column).select("text", "label")
    model_dir = new_scratch_path(spark, "toxicity-model")
    with short_lived_shuffles(spark):
        with temporary_scratch(spark):
            tables, uniform_probs = _estimate_tables(
                _build_bigram_counts(examples), deviations
            )
            tables = {
                key: _materialize_table(df, key, model_dir)
                for key, df in tables.items()
            }
        hot = {
            key: _select_hot_entries(df, key, hot_ngrams) for key, df in tables.items()
        }
    model = ToxicityModel(
        tables,
        spark.sparkContext.broadcast(hot),
        uniform_probs,
        rare_pairs=tables["pair"]
        .where(col("weight") <= hot["pair"].border)
        .drop("weight"),
        open_shares={key: entries.open_share for key, entries in hot.items()},
    )

    margin_bin = F.round(_likelihood_margin() * _MARGIN_STEPS).alias("step")
    histogram = model._means(examples, col("label")).groupBy(margin_bin, "tag").count()
    bins, targets, weights = np.reshape(sorted(histogram.collect()), (-1, 3)).T
    slope, intercept = _fit_logistic(bins / _MARGIN_STEPS, targets, weights)
    return replace(model, slope=slope, intercept=intercept)


def _likelihood_margin() -> Column:
    """Return toxic minus ordinary log-likelihood per word, mapped to [-1, 1] with tanh."""
    return tanh((col("toxic") - col("ordinary")) / TOXIC_WEIGHT**0.5)


def _bigram_parts() -> dict[str, Column]:
    return {
        "context": shiftrightunsigned("pair", _WORD_BITS),
        "word": col("pair").bitwiseAND(2**_WORD_BITS - 1),
    }


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bigram keys and the word count of each text.

    The lower bits hold the word's hash and the upper bits the previous word's (0 for a first word).
    """
    hashes, word_counts = split_terms(texts)
    words = (hashes >> _WORD_BITS).view(np.int64)
    prev_words = np.roll(words, 1)
    prev_words[arrays.lengths_to_offsets(word_counts)[:-1][word_counts > 0]] = 0
    return prev_words << _WORD_BITS | words, word_counts


def _deduplicate_per_text(
    bigrams: np.ndarray, word_counts: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct selected bigrams, their frequencies, and the number per text."""
    indices = np.flatnonzero(mask)
    lengths = np.diff(indices.searchsorted(arrays.lengths_to_offsets(word_counts)))
    return arrays.distinct_per_run(bigrams[indices], lengths)


def _build_bigram_counts(examples: DataFrame) -> DataFrame:
    """Write each bigram's document frequency per class to a scratch table and return it.

    Bigrams are sorted and stored as two word columns, which compress far better than packed keys.
    """
    spark = examples.sparkSession
    counts_dir = new_scratch_path(spark, "pair-counts")
    first = shiftright("pair", _WORD_BITS).cast("int").alias("first")
    second = (
        shiftright(shiftleft("pair", _WORD_BITS), _WORD_BITS)
        .cast("int")
        .alias("second")
    )
    write_options = {"compression": "zstd", "parquet.enable.dictionary": False}
    for part in range(_COUNT_SLICES):
        counts = examples.mapInArrow(partial(_count_bigrams, part), _COUNTS_SCHEMA)
        counts = counts.groupBy("pair").agg(
            *[F.sum(name).alias(name) for name in CLASSES]
        )
        counts = counts.sortWithinPartitions("pair").select(first, second, *CLASSES)
        counts.write.options(**write_options).mode("append").parquet(counts_dir)
    upper_bits = shiftleft(col("first").cast("long"), _WORD_BITS)
    bigram = upper_bits.bitwiseOR(
        col("second").cast("long").bitwiseAND(2**_WORD_BITS - 1)
    )
    return (
        spark.read.schema(counts.schema)
        .parquet(counts_dir)
        .select(bigram.alias("pair"), *CLASSES)
    )


def _count_bigrams(
    part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches):
        bigrams, counts = _extract_bigrams(block["text"])
        in_slice = (bigrams >> _WORD_BITS) % _COUNT_SLICES == part
        bigrams, _, lengths = _deduplicate_per_text(bigrams, counts, in_slice)
        bigrams, inverse, counts = np.unique(
            bigrams, return_inverse=True, return_counts=True
        )
        is_toxic = np.repeat(block["label"].to_numpy() == 1, lengths)
        toxic = np.bincount(inverse[is_toxic], minlength=len(bigrams))
        yield pa.record_batch(
            {"pair": bigrams, "ordinary": counts - toxic, "toxic": toxic}
        )


def _pool_counts(counts: DataFrame, deviations: float) -> DataFrame:
    """Replace each class's count with the pooled count plus its own excess, and add ``weight``.

    The excess is scaled to the size of the whole corpus, so that both models have the same total
    count and the discount has the same effect in each.
    """
    sums = counts.agg(*[coalesce(F.sum(name), lit(0)) + 1 for name in CLASSES]).first()
    totals = dict(zip(CLASSES, sums))
    grand_total = sum(sums)
    excess = {}
    for own, other in (CLASSES, CLASSES[::-1]):
        ratio = totals[own] / totals[other]
        expected = col(other) * ratio
        variance = (expected + _PSEUDOCOUNT * max(1, ratio)) * (1 + ratio)
        excess[own] = greatest(
            col(own) - expected - deviations * sqrt(variance), lit(0.0)
        )
    combined = col("ordinary") + col("toxic")
    pooled = combined - excess["ordinary"] - excess["toxic"]
    return counts.withColumns(
        {"weight": combined}
        | {
            name: pooled + excess[name] * (grand_total / totals[name])
            for name in CLASSES
        }
    )


def _is_repeated() -> Column:
    return col("weight") > 1


def _discounted_count(class_name: str) -> Column:
    """Return an n-gram's discounted count. The remaining mass goes to the next lower order."""
    return when(_is_repeated(), col(class_name) - DISCOUNT).otherwise(0.0)


def _mass_aggregates() -> list[Column]:
    totals = [F.sum(name).alias(f"total_{name}") for name in CLASSES]
    return totals + [
        F.sum(_discounted_count(name)).alias(f"kept_{name}") for name in CLASSES
    ]


def _estimate_tables(
    counts: DataFrame, deviations: float
) -> tuple[dict[str, DataFrame], list[float]]:
    """Return the model tables by key column and each class's uniform base probability.

    The base probability is added to every word, including out-of-vocabulary words.
    """
    counts = counts.withColumns(_bigram_parts())
    continuations = counts.groupBy("word").agg(
        *[count_if(col(name) > 0).alias(name) for name in CLASSES]
    )
    bigrams = _pool_counts(counts, 2 * deviations)
    unigrams = _pool_counts(materialize_to_parquet(continuations), deviations)
    contexts = bigrams.groupBy("context").agg(
        *_mass_aggregates(), F.sum("weight").alias("weight")
    )
    masses = (
        unigrams.agg(*_mass_aggregates(), count("*").alias("vocabulary"))
        .fillna(0)
        .first()
    )

    uniform_probs = []
    for name in CLASSES:
        bigrams = bigrams.withColumn(f"count_{name}", _discounted_count(name))
        total = col(f"total_{name}") + 1
        backoff = greatest(total - col(f"kept_{name}"), lit(1.0)) / total
        contexts = contexts.withColumns(
            {f"total_{name}": total, f"backoff_{name}": backoff}
        )
        # Spread the leftover unigram mass uniformly over the vocabulary plus one unknown word.
        unigram_total = masses[f"total_{name}"] + 1
        unigrams = unigrams.withColumn(
            f"chance_{name}", _discounted_count(name) / unigram_total
        )
        uniform_probs.append(
            (1 - masses[f"kept_{name}"] / unigram_total) / (masses["vocabulary"] + 1)
        )
    tables = {
        "pair": bigrams.where(_is_repeated()),
        "context": contexts.where(col("kept_toxic") > 0),
        "word": unigrams.where(_is_repeated()),
    }
    return tables, uniform_probs


def _materialize_table(df: DataFrame, key: str, model_dir: str) -> DataFrame:
    """Write a model table to ``model_dir``, which persists after fitting, and read it back."""
    df = df.select(
        key, "weight", *[col(column).cast("float") for column in _TABLE_DEFAULTS[key]]
    )
    df.write.parquet(f"{model_dir}/{key}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{model_dir}/{key}")


def _select_hot_entries(table: DataFrame, key: str, limit: int) -> HotEntries:
    """Split the table at the lowest weight threshold that leaves at most ``limit`` hot entries."""
    histogram = sorted(table.groupBy("weight").count().collect(), reverse=True)
    weights, entry_counts = np.reshape(histogram, (-1, 2)).T
    over_limit = entry_counts.cumsum() > limit
    threshold = int(weights[over_limit].max(initial=0))
    is_hot = col("weight") > threshold

    hot = table.where(is_hot).drop("weight").toArrow().sort_by(key)
    values = [
        np.append(hot[column], default)
        for column, default in _TABLE_DEFAULTS[key].items()
    ]

    bitmap = np.zeros(
        int(np.clip(entry_counts[over_limit].sum(), 1, _BITMAP_CELLS)), np.int64
    )
    if over_limit.any():
        slot = pmod(key, lit(_bitmap_size(bitmap)))
        bit_offset = slot.bitwiseAND(2**_CELL_BITS - 1).cast("int")
        bit = call_function("shiftleft", lit(1).cast("long"), bit_offset)
        cells = (
            table.where(~is_hot).groupBy(shiftright(slot, _CELL_BITS)).agg(bit_or(bit))
        )
        cell_indices, cell_values = cells.toArrow().columns
        bitmap[cell_indices.to_numpy()] = cell_values.to_numpy()
    rare_ratio = (weights * entry_counts)[over_limit].sum() / max(
        1, (weights * entry_counts).sum()
    )
    fill_ratio = np.bitwise_count(bitmap.view(np.uint64)).sum() / _bitmap_size(bitmap)
    values = np.array(values, np.float32)
    return HotEntries(
        hot[key].to_numpy(),
        values,
        bitmap,
        threshold,
        float(max(rare_ratio, fill_ratio)),
    )


def _bitmap_size(bitmap: np.ndarray) -> int:
    """Return the number of usable bits, which is odd so a bigram's slot depends on both words."""
    return (len(bitmap) << _CELL_BITS) - 1


def _word_probabilities[T: (np.ndarray, Column)](
    values: dict[str, T], uniform_probs: list[float]
) -> tuple[T, T]:
    """Compute P(word | context) for each class from the values of the three tables."""
    ordinary, toxic = (
        values[f"count_{name}"] / values[f"total_{name}"]
        + values[f"backoff_{name}"] * (values[f"chance_{name}"] + uniform_prob)
        for name, uniform_prob in zip(CLASSES, uniform_probs)
    )
    return ordinary, TOXIC_WEIGHT * toxic + (1 - TOXIC_WEIGHT) * ordinary


def _lookup_hot_entries(
    hot: dict[str, HotEntries], bigrams: np.ndarray
) -> tuple[dict, dict]:
    """Return the bigrams' values by column and a mask of unresolved keys by table.

    A key is unresolved if it is not hot but the bitmap indicates that it may be in the table.
    """
    mask = 2**_WORD_BITS - 1
    queries = {
        "pair": bigrams,
        "context": bigrams >> _WORD_BITS & mask,
        "word": bigrams & mask,
    }
    values, is_unresolved = {}, {}
    for key, (hot_keys, hot_values, bitmap, *_) in hot.items():
        indices = arrays.find_sorted(hot_keys, queries[key])
        slots = queries[key] % _bitmap_size(bitmap)
        is_bit_set = (
            bitmap[slots >> _CELL_BITS] >> (slots & 2**_CELL_BITS - 1) & 1
        ) == 1
        is_unresolved[key] = (indices < 0) & is_bit_set
        values.update(zip(_TABLE_DEFAULTS[key], hot_values[:, indices].astype(float)))
    return values, is_unresolved


def _sum_hot_log_likelihoods(
    hot: dict[str, HotEntries], uniform_probs: list[float], texts: pa.Array
) -> dict:
    """Return each text's word count, partial log-likelihoods, and bigrams that need a join.

    A key is resolved if it is hot or definitely absent from its table. ``rare_pairs`` have a
    resolved word and context and are summed as if absent from the bigram table, so only those that
    match in the join need a correction. ``rare_words`` holds the other unresolved bigrams, which
    are excluded from the sums.
    """
    bigrams, word_counts = _extract_bigrams(texts)
    unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
    values, is_unresolved = _lookup_hot_entries(hot, unique_bigrams)
    has_rare_word = is_unresolved["context"] | is_unresolved["word"]
    join_masks = {
        "rare_pairs": is_unresolved["pair"] & ~has_rare_word,
        "rare_words": has_rare_word,
    }

    text_indices = arrays.lengths_to_run_ids(word_counts)
    result = {"words": word_counts}
    for name, probs in zip(CLASSES, _word_probabilities(values, uniform_probs)):
        log_probs = np.log(np.where(has_rare_word, 1, probs))
        result[name] = np.bincount(text_indices, log_probs[inverse], len(texts)).astype(
            float
        )
    for name, needs_join in join_masks.items():
        *columns, lengths = _deduplicate_per_text(
            bigrams, word_counts, needs_join[inverse]
        )
        entries = pa.StructArray.from_arrays(columns, ["pair", "repeats"])
        result[name] = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(lengths), entries
        )
    return result


def _fit_logistic(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the MAP slope and intercept of a logistic regression, using damped Newton steps."""
    design = np.column_stack([margins, np.ones(len(margins))])
    precision = np.diag(_CALIBRATION_PRIORS**-2)
    coefs = np.zeros(2)
    for _ in range(200):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probs - targets)) + precision @ coefs
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + precision
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return coefs.tolist()
