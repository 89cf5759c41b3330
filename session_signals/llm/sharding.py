"""Repartition texts into balanced partitions, each of roughly one language and text length.

This lets a search skip shards in a different language from the query, and similar document lengths
keep score bounds tight. The layout is based on sampling, which affects run time but not results.
"""

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from session_signals.llm import arrays
from session_signals.llm.texts import split_terms
from session_signals.schemas import DOUBLE, LONG, schema
from session_signals.sources.lookups import create_local_df
from session_signals.sources.scratch import materialize_to_parquet, temporary_scratch

_SAMPLES_PER_PARTITION = 256
_SIZE_BUCKETS_PER_DOUBLING = 3
# Loads are estimated and texts are assigned by hash, so leave headroom for random variation.
_TARGET_FILL_RATIO = 0.9
_HASH_RANGE = 2**40
_GOLDEN_RATIO = (1 + 5**0.5) / 2
_SPANS_SCHEMA = schema(language=LONG, size=LONG, start=DOUBLE, span=DOUBLE)

_PREFIX_SAMPLE_SIZE = 2000
_PREFIX_CHARS = 1000
_NUM_COMMON_TERMS = 256
_MAX_LANGUAGES = 32
_MIN_PREFIX_SAMPLES = 40
# Clusters whose centroids exceed this cosine similarity are treated as the same language.
_SAME_LANGUAGE_THRESHOLD = 0.6
# A term is a marker for a language if it is over this many times as frequent there as in any other.
_MARKER_RATIO = 8
_MARKER_SLOTS = 2**20
# A text is mixed-language if its primary language's markers make up less than _FIRST_SHARE of its
# words, or its secondary language's markers make up more than _SECOND_SHARE.
_FIRST_SHARE, _SECOND_SHARE = 0.02, 0.005


def partition_by_language_and_size(
    texts: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the repartitioned ``doc_id`` and ``text`` rows, and a rank for each partition.

    Partitions rarely exceed the limits. Any prefix of the ranking is spread across languages and
    lengths, with a bias towards long texts because they match the most queries.
    """
    text_bytes = octet_length("text")
    size_bucket = floor(log2(text_bytes + 1) * _SIZE_BUCKETS_PER_DOUBLING)
    row_load = least(greatest(text_bytes / max_bytes, lit(1 / max_rows)), lit(1.0))
    with temporary_scratch(texts.sparkSession):
        sample = materialize_to_parquet(
            texts.where(_deterministic_uniform(0) < row_load * _SAMPLES_PER_PARTITION)
        )
        keys = {"language": _detect_language(sample), "size": size_bucket}
        estimated_load = F.sum(greatest(row_load, lit(1 / _SAMPLES_PER_PARTITION)))
        strata = sample.withColumns(keys).groupBy(*keys).agg(estimated_load).collect()

    spans, rank_keys = [], []
    strata.sort(key=lambda row: (row["language"], -row["size"]))
    for language, language_strata in groupby(strata, lambda row: row["language"]):
        _, size_buckets, loads = zip(*language_strata)
        num_partitions = math.ceil(sum(loads) / _TARGET_FILL_RATIO)
        widths = np.array(loads) * num_partitions / sum(loads)
        starts = len(rank_keys) + widths.cumsum() - widths
        spans += [
            (language, *span)
            for span in zip(size_buckets, starts.tolist(), widths.tolist())
        ]
        rank_keys += [
            i * _GOLDEN_RATIO % 1 * i / num_partitions for i in range(num_partitions)
        ]

    ranks = np.argsort(np.argsort(rank_keys or [0], kind="stable"))
    lookup_df = broadcast(create_local_df(texts.sparkSession, spans, _SPANS_SCHEMA))
    # The few texts whose (language, size) stratum was not sampled go to the last partition.
    partition_id = coalesce(
        col("start") + col("span") * _deterministic_uniform(1), lit(len(ranks) - 1)
    )
    assigned_df = texts.withColumns(keys).join(lookup_df, list(keys), "left")
    assigned_df = assigned_df.select(
        "doc_id", "text", partition_id.cast("int").alias("partition")
    )
    return assigned_df.repartitionById(len(ranks), "partition").drop("partition"), ranks


def _deterministic_uniform(seed: int) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across reads of the same row."""
    return pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_HASH_RANGE)) / _HASH_RANGE


def _detect_language(sample: DataFrame) -> Column:
    """Return the id of the language with most markers in ``text``. Mixed texts get separate ids."""
    prefixes_df = sample.select(
        substring("text", 1, _PREFIX_CHARS), _deterministic_uniform(2).alias("draw")
    )
    prefixes = [
        row[0]
        for row in prefixes_df.orderBy("draw").limit(_PREFIX_SAMPLE_SIZE).collect()
    ]
    markers = _find_language_markers(pa.array(prefixes, pa.string()))
    if len(markers) < 2:
        return lit(0).cast("long")

    @arrow_udf("long")
    def classify_language(texts: pa.Array) -> pa.Array:
        labels = [
            _classify_languages(texts[rows], markers)
            for rows in arrays.slice_by_text_bytes(texts)
        ]
        return pa.array(np.concatenate(labels))

    return classify_language("text")


def _find_language_markers(prefixes: pa.Array) -> list[np.ndarray]:
    """Cluster the prefixes into languages by common terms and return each one's marker terms."""
    if len(prefixes) < 2 * _MIN_PREFIX_SAMPLES:
        return []
    hashes, _, sizes = arrays.distinct_per_run(*split_terms(prefixes))
    terms, doc_frequencies = np.unique(hashes, return_counts=True)
    terms = np.sort(
        terms[np.argsort(-doc_frequencies, kind="stable")[:_NUM_COMMON_TERMS]]
    )
    # The last column is a catch-all for out-of-vocabulary terms.
    term_matrix = np.zeros((len(prefixes), len(terms) + 1))
    term_matrix[arrays.lengths_to_run_ids(sizes), arrays.find_sorted(terms, hashes)] = 1
    term_matrix = term_matrix[term_matrix[:, :-1].any(axis=1), :-1]

    term_rates = term_matrix[:_MAX_LANGUAGES]
    for min_cluster_size in range(4, _MIN_PREFIX_SAMPLES + 1, 4):
        if not len(term_rates):
            break
        centroids = term_rates / np.linalg.norm(term_rates, axis=1, keepdims=True)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > _SAME_LANGUAGE_THRESHOLD, -1).any(axis=1)
        ]
        labels = (term_matrix @ centroids.T).argmax(axis=1)
        valid_clusters = np.flatnonzero(np.bincount(labels) >= min_cluster_size)
        term_rates = np.array(
            [term_matrix[labels == cluster].mean(axis=0) for cluster in valid_clusters]
        )
    if len(term_rates) < 2:
        return []
    return [
        terms[rates > np.sort(term_rates, axis=0)[-2] * _MARKER_RATIO]
        for rates in term_rates
    ]


def _classify_languages(texts: pa.Array, markers: list[np.ndarray]) -> np.ndarray:
    num_languages = len(markers)
    language_by_slot = np.full(_MARKER_SLOTS, num_languages, np.uint8)
    for language, terms in enumerate(markers):
        language_by_slot[terms % _MARKER_SLOTS] = language
    hashes, word_counts = split_terms(texts)
    flat_indices = np.repeat(np.arange(len(texts)) * (num_languages + 1), word_counts)
    flat_indices += language_by_slot.take(hashes.view(np.int64) & _MARKER_SLOTS - 1)
    votes = np.bincount(flat_indices, minlength=len(texts) * (num_languages + 1))
    votes = votes.reshape(len(texts), -1)[:, :-1]
    second_votes, top_votes = np.sort(votes)[:, -2:].T
    is_mixed = (top_votes <= word_counts * _FIRST_SHARE) | (
        second_votes > 1 + word_counts * _SECOND_SHARE
    )
    return votes.argmax(axis=1) + num_languages * is_mixed
