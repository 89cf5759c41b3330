"""Batched block-max WAND search over one shard of an inverted index (Ding and Suel, 2011).

Documents are numbered so that similar ones are adjacent. A query skips the shard if the maximum
impacts of its posting lists cannot reach its threshold. Otherwise its short posting lists are
scored exhaustively. Long lists are read only at pivots: documents whose short-list score plus the
upper bound on their long-list score reaches the threshold.

The first upper bound uses the maximum impact per block of documents. If that leaves too many
pivots, a tighter bound is used: the long lists are grouped into bands, with a maximum impact per
document and band. A query that still has too many pivots falls back to exhaustive scoring. Hits
raise the threshold for later shards, and no document that could enter the top k is pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from session_signals.llm import arrays

BLOCK_DOCUMENTS = 128
SCORE_DECIMALS = 6

_MAX_LONG_LISTS = 1024
_LONG_LIST_FRACTION = 1 / 96
# Postings per band, relative to the document count. Larger values give fewer but looser bounds.
_BAND_FRACTION = 0.2
# Above this fraction of pivots, a full scan is cheaper than scoring each pivot individually.
_PIVOT_FRACTION = 1 / 24
_QUERY_BATCH_SIZE = 256
_POSTING_BATCH_SIZE = 2**16
_POSTINGS_PER_STRIP = 4
# Upper bounds are compared with rounded scores, so the comparison needs this tolerance.
_ROUNDING_TOLERANCE = 10.0**-SCORE_DECIMALS
# Covers the worst-case float32 rounding error of a sum over all long lists.
_UPPER_BOUND_SAFETY_FACTOR = 1 + 2 * _MAX_LONG_LISTS * float(np.finfo(np.float32).eps)


class QueryGroup(NamedTuple):
    """A batch of queries, each with ``sizes[i]`` consecutive entries in ``term_of`` and ``counts``."""

    ids: np.ndarray
    sizes: np.ndarray
    term_of: np.ndarray
    counts: np.ndarray
    terms: np.ndarray
    idf: np.ndarray


class QueryWeights(NamedTuple):
    """Sparse posting-list weights, with ``sizes[i]`` entries of ``lists`` and ``values`` per query."""

    sizes: np.ndarray
    lists: np.ndarray
    values: np.ndarray

    def of(self, query_indices: np.ndarray) -> Self:
        entries = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.sizes)[query_indices],
            self.sizes[query_indices],
        )
        return QueryWeights(
            self.sizes[query_indices],
            self.lists.take(entries),
            self.values.take(entries),
        )

    def where(self, mask: np.ndarray) -> Self:
        entries = np.flatnonzero(mask)
        sizes = np.diff(entries.searchsorted(arrays.lengths_to_offsets(self.sizes)))
        return QueryWeights(sizes, self.lists.take(entries), self.values.take(entries))

    def renumbered(self, index_map: np.ndarray) -> Self:
        return self._replace(lists=index_map.take(self.lists))

    def sums(self, impacts: np.ndarray) -> np.ndarray:
        """Return the dot product of each query's weights and the corresponding ``impacts``."""
        sums = np.zeros(len(self.sizes))
        non_empty = np.flatnonzero(self.sizes)
        sums[non_empty] = np.add.reduceat(
            self.values * impacts, arrays.lengths_to_offsets(self.sizes)[non_empty]
        )
        return sums

    def matrix(self, width: int) -> np.ndarray:
        """Return a dense query-by-list weight matrix, summing duplicate entries."""
        num_queries = len(self.sizes)
        flat_indices = (
            np.repeat(np.arange(num_queries) * width, self.sizes) + self.lists
        )
        return np.bincount(flat_indices, self.values, num_queries * width).reshape(
            num_queries, width
        )


class TopK:
    """The running top k hits per query, ordered by score descending, then document id ascending."""

    def __init__(self, k: int, floors: np.ndarray) -> None:
        self.k = k
        self.scores = np.full((len(floors), k), -1.0)
        self.doc_ids = np.zeros((len(floors), k), np.int64)
        self.thresholds = floors.copy()

    def offer(
        self, query_indices: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored (query, document) pairs into the top k and update the thresholds."""
        competitive = np.flatnonzero(scores > self.cutoffs()[query_indices])
        if not len(competitive):
            return
        updated = np.unique(query_indices[competitive])
        merged_queries = np.concatenate(
            [np.repeat(updated, self.k), query_indices[competitive]]
        )
        merged_ids = np.concatenate(
            [self.doc_ids[updated].ravel(), doc_ids[competitive]]
        )
        merged_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[competitive].round(SCORE_DECIMALS)]
        )
        order = np.lexsort([merged_ids, -merged_scores, merged_queries])
        best = order[
            arrays.run_starts(merged_queries[order])[:, None] + np.arange(self.k)
        ]
        self.scores[updated], self.doc_ids[updated] = (
            merged_scores[best],
            merged_ids[best],
        )
        self.thresholds[updated] = np.maximum(
            self.thresholds[updated], merged_scores[best[:, -1]]
        )

    def expect(self, query_indices: np.ndarray, lower_bounds: np.ndarray) -> None:
        """Raise thresholds using a matrix of score lower bounds for documents not yet offered."""
        floors = _kth_largest(lower_bounds, self.k) - _ROUNDING_TOLERANCE
        self.thresholds[query_indices] = np.maximum(
            self.thresholds[query_indices], floors
        )

    def cutoffs(self) -> np.ndarray:
        """Return the value per query that an unrounded score or bound must exceed to compete."""
        return np.maximum(self.thresholds - _ROUNDING_TOLERANCE, 0)

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, document id and score of each hit that meets its threshold."""
        indices = np.nonzero(self.scores >= self.thresholds[:, None])
        return indices[0], self.doc_ids[indices], self.scores[indices]


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th largest score in each row, or 0 if there are fewer than k columns."""
    return (
        np.partition(scores, -k)[:, -k]
        if k <= scores.shape[1]
        else np.zeros(len(scores))
    )


class ShortPostingLists:
    """Posting lists stored in padded, fixed-size strips.

    Fetching a strip costs little more than fetching a single posting. The padding has zero impact,
    so it does not affect scores.
    """

    def __init__(
        self, sizes: np.ndarray, documents: np.ndarray, impacts: np.ndarray, width: int
    ) -> None:
        self._width = width
        self._first_strips = arrays.lengths_to_offsets(-(-sizes // _POSTINGS_PER_STRIP))
        shape = self._first_strips[-1], _POSTINGS_PER_STRIP
        self._documents = np.zeros(shape, np.min_scalar_type(width))
        self._impacts = np.zeros(shape)
        positions = arrays.concat_ranges(
            self._first_strips[:-1] * _POSTINGS_PER_STRIP, sizes
        )
        self._documents.ravel()[positions] = documents
        self._impacts.ravel()[positions] = impacts

    def scores(self, weights: QueryWeights) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the query-by-document matrix of short-list scores in cache-sized batches of rows."""
        first_strips = self._first_strips.take(weights.lists)
        strip_counts = self._first_strips.take(weights.lists + 1) - first_strips
        strip_offsets = arrays.lengths_to_offsets(strip_counts)
        padded_sizes = strip_counts * _POSTINGS_PER_STRIP
        shifts = first_strips - strip_offsets[:-1]
        query_offsets = arrays.lengths_to_offsets(weights.sizes)
        posting_counts = np.diff(strip_offsets[query_offsets]) * _POSTINGS_PER_STRIP

        for rows in arrays.slice_by_weight(
            posting_counts + self._width // 2, _POSTING_BATCH_SIZE
        ):
            entries = slice(query_offsets[rows.start], query_offsets[rows.stop])
            output_size = (rows.stop - rows.start) * self._width
            strips = shifts[entries].repeat(strip_counts[entries])
            strips += np.arange(
                strip_offsets[entries.start], strip_offsets[entries.stop]
            )
            flat_indices = np.arange(0, output_size, self._width).repeat(
                posting_counts[rows]
            )
            flat_indices += self._documents.take(strips, axis=0, mode="clip").ravel()
            contributions = weights.values[entries].repeat(padded_sizes[entries])
            contributions *= self._impacts.take(strips, axis=0, mode="clip").ravel()
            sums = np.bincount(flat_indices, contributions, output_size).astype(
                float, copy=False
            )
            yield rows, sums.reshape(-1, self._width)


class Shard:
    """An index shard: posting lists in term order, as runs of ``documents`` and BM25 ``impacts``."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        list_sizes: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._by_id = np.argsort(doc_ids)
        self._terms = terms
        self._blocks = -(-len(doc_ids) // BLOCK_DOCUMENTS)
        self._width = width = self._blocks * BLOCK_DOCUMENTS

        long_indices = np.flatnonzero(list_sizes > len(doc_ids) * _LONG_LIST_FRACTION)
        long_indices = long_indices[
            np.argsort(-list_sizes[long_indices])[:_MAX_LONG_LISTS]
        ]
        list_starts = arrays.lengths_to_offsets(list_sizes)[:-1]
        # The last entry of these arrays is a sentinel for terms missing from the shard.
        self._list_maxima = (
            np.append(np.maximum.reduceat(impacts, list_starts), 0)
            * _UPPER_BOUND_SAFETY_FACTOR
        )
        self._long_row = np.full(len(terms) + 1, -1, np.int16)
        self._long_row[long_indices] = np.arange(len(long_indices))

        short_sizes = np.where(self._long_row[:-1] < 0, list_sizes, 0)
        is_short = np.repeat(self._long_row[:-1] < 0, list_sizes)
        self._short_lists = ShortPostingLists(
            short_sizes, documents[is_short], impacts[is_short], width
        )

        long_sizes = list_sizes[long_indices]
        long_postings = arrays.concat_ranges(list_starts[long_indices], long_sizes)
        documents = documents[long_postings]
        impacts = impacts[long_postings]
        self._long_lists = np.zeros((len(long_indices), width))
        self._long_lists.ravel()[
            arrays.lengths_to_run_ids(long_sizes) * width + documents
        ] = impacts

        band_capacity = max(1, int(len(doc_ids) * _BAND_FRACTION))
        self._band_of = (
            arrays.lengths_to_offsets(np.minimum(long_sizes, band_capacity))[:-1]
            // band_capacity
        )
        num_bands = self._band_of.max(initial=-1) + 1
        self._band_maxima = np.zeros((num_bands, width), np.float32)
        flat_indices = np.repeat(self._band_of * width, long_sizes) + documents
        np.maximum.at(
            self._band_maxima.ravel(),
            flat_indices,
            impacts.astype(np.float32) * _UPPER_BOUND_SAFETY_FACTOR,
        )
        block_starts = np.arange(0, width, BLOCK_DOCUMENTS)
        self._block_maxima = np.maximum.reduceat(
            self._band_maxima, block_starts, axis=1
        )

    def search(self, queries: QueryGroup, top_k: TopK) -> int:
        """Add this shard's hits to ``top_k`` and return the number of (query, block) pairs read."""
        list_indices = arrays.find_sorted(self._terms, queries.terms)
        term_counts = QueryWeights(queries.sizes, queries.term_of, queries.counts)
        upper_bounds = term_counts.sums(
            (queries.idf * self._list_maxima[list_indices]).take(queries.term_of)
        )
        active_queries = np.flatnonzero(upper_bounds > top_k.cutoffs())
        blocks_read = 0
        for start in range(0, len(active_queries), _QUERY_BATCH_SIZE):
            query_indices = active_queries[start : start + _QUERY_BATCH_SIZE]
            sizes, term_indices, counts = term_counts.of(query_indices)
            weights = QueryWeights(
                sizes,
                list_indices.take(term_indices),
                queries.idf.take(term_indices) * counts,
            )
            long_row_weights = weights.renumbered(self._long_row)
            is_long = long_row_weights.lists >= 0
            short_weights = weights.where(~is_long & (weights.lists >= 0))
            blocks_read += self._step(
                query_indices, short_weights, long_row_weights.where(is_long), top_k
            )
        return blocks_read

    def _step(
        self,
        query_indices: np.ndarray,
        short_weights: QueryWeights,
        long_weights: QueryWeights,
        top_k: TopK,
    ) -> int:
        is_block_read = np.zeros((len(query_indices), self._blocks), bool)
        unseeded_rows = np.flatnonzero(top_k.cutoffs()[query_indices] == 0)
        top_k.expect(
            query_indices[unseeded_rows],
            self._long_scores(long_weights.of(unseeded_rows), BLOCK_DOCUMENTS),
        )
        is_block_read[unseeded_rows, 0] = True

        cutoffs = top_k.cutoffs()[query_indices]
        band_weights = (
            long_weights.renumbered(self._band_of)
            .matrix(len(self._band_maxima))
            .astype(np.float32)
        )
        # Skip block-level bounds that average over half the threshold: they leave too many pivots.
        needs_fallback = (band_weights @ self._block_maxima).mean(axis=1) > cutoffs / 2
        for maxima, is_fallback in (
            (self._block_maxima, False),
            (self._band_maxima, True),
        ):
            rows = np.flatnonzero(needs_fallback == is_fallback)
            if not len(rows):
                continue
            bounds = (band_weights[rows] @ maxima).reshape(len(rows), self._blocks, -1)
            needs_fallback[rows], flat_indices, scores = self._pivots(
                short_weights.of(rows), bounds, cutoffs[rows]
            )
            query_rows = rows[flat_indices // self._width]
            documents = flat_indices % self._width
            scores += self._long_scores_at(long_weights, query_rows, documents)
            top_k.offer(query_indices[query_rows], self._doc_ids[documents], scores)
            is_block_read[query_rows, documents // BLOCK_DOCUMENTS] = True

        if len(rows := np.flatnonzero(needs_fallback)):
            self._read_whole(
                query_indices[rows],
                short_weights.of(rows),
                long_weights.of(rows),
                top_k,
            )
            is_block_read[rows] = True
        return int(is_block_read.sum())

    def _pivots(
        self, short_weights: QueryWeights, bounds: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the documents whose score upper bound exceeds each query's cutoff.

        Returns a mask of the queries with too many pivots, followed by the flat (query, document)
        indices and short-list scores of the remaining queries' pivots.
        """
        exceeds_limit = np.zeros(len(cutoffs), bool)
        results = []
        max_pivots = self._width * _PIVOT_FRACTION
        for rows, short_scores in self._short_lists.scores(short_weights):
            upper_bounds = short_scores.reshape(-1, self._blocks, BLOCK_DOCUMENTS)
            upper_bounds += bounds[rows]
            flat_indices = (
                (upper_bounds > cutoffs[rows, None, None]).ravel().nonzero()[0]
            )
            if len(flat_indices) > max_pivots:
                query_rows = flat_indices // self._width
                exceeds_limit[rows] = (
                    np.bincount(query_rows, minlength=len(short_scores)) > max_pivots
                )
                flat_indices = flat_indices[~exceeds_limit[rows][query_rows]]
            results.append(
                (
                    flat_indices + rows.start * self._width,
                    upper_bounds.take(flat_indices),
                )
            )
        flat_indices, pivot_bounds = map(np.concatenate, zip(*results))
        return (
            exceeds_limit,
            flat_indices,
            pivot_bounds
            - bounds.take(flat_indices * bounds.shape[2] // BLOCK_DOCUMENTS),
        )

    def _long_scores(self, long_weights: QueryWeights, documents: int) -> np.ndarray:
        """Return each query's long-list scores for the first ``documents`` documents."""
        return (
            long_weights.matrix(len(self._long_lists)) @ self._long_lists[:, :documents]
        )

    def _long_scores_at(
        self, long_weights: QueryWeights, query_rows: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return the long-list score of each (query, document) pair."""
        scores = np.empty(len(query_rows))
        for pairs in arrays.slice_by_weight(
            long_weights.sizes[query_rows], _POSTING_BATCH_SIZE
        ):
            pair_weights = long_weights.of(query_rows[pairs])
            flat_indices = pair_weights.lists.astype(np.intp) * self._width + documents[
                pairs
            ].repeat(pair_weights.sizes)
            scores[pairs] = pair_weights.sums(self._long_lists.take(flat_indices))
        return scores

    def _read_whole(
        self,
        query_indices: np.ndarray,
        short_weights: QueryWeights,
        long_weights: QueryWeights,
        top_k: TopK,
    ) -> None:
        """Score every document and offer the best. Only the k smallest tied ids can qualify."""
        long_scores = self._long_scores(long_weights, self._width)
        results = []
        for rows, short_scores in self._short_lists.scores(short_weights):
            scores = (short_scores + long_scores[rows]).take(self._by_id, axis=1)
            rounded = scores.round(SCORE_DECIMALS)
            kth_score = _kth_largest(rounded, top_k.k)[:, None]
            ties = (rounded == kth_score) & (scores > 0)
            query_rows, positions = np.nonzero(
                (rounded > kth_score) | ties & (ties.cumsum(axis=1) <= top_k.k)
            )
            doc_ids = self._doc_ids[self._by_id[positions]]
            results.append(
                (
                    query_indices[rows][query_rows],
                    doc_ids,
                    scores[query_rows, positions],
                )
            )
        top_k.offer(*map(np.concatenate, zip(*results)))
