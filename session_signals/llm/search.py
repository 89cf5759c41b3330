"""Exact BM25 top-k search over a sharded inverted index.

Indexing shuffles the texts once so that each shard holds documents of similar language and length.
Every shard is scored with corpus-wide statistics (document count, average length and document
frequencies), so scores are independent of the sharding and merging per-shard top-k hits is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from session_signals.llm import arrays
from session_signals.llm.block_max import QueryGroup, Shard, TopK
from session_signals.llm.sharding import partition_by_language_and_size
from session_signals.llm.texts import select_id_and_text, split_terms
from session_signals.sources.scratch import materialize_to_parquet, new_scratch_path

_SHARD_BYTES = 16 * 2**20
_MAX_GROUP_QUERIES = 4096
_MAX_GROUP_BYTES = 8 * 2**20
_WAVE_GROWTH_FACTOR = 8

_SHARDS_SCHEMA = (
    "n_documents long, n_terms long, terms array<long>, list_sizes array<int>, "
    "doc_ids binary, lengths binary, documents binary, counts binary"
)
_QUERY_GROUPS_SCHEMA = (
    "terms array<long>, ids binary, sizes binary, term_of binary, counts binary"
)
_HITS_SCHEMA = "query long, query_id long, doc_id long, score double"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. A document's score is the sum over all query terms, including repeats, of

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean)).
    """

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored in ``folder`` by ``build_index``."""

    spark: SparkSession
    folder: str

    @property
    def shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARDS_SCHEMA}, part int").parquet(
            f"{self.folder}/shards"
        )

    @property
    def frequencies(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/frequencies")

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        block_bytes: int = 64 * 2**20,
    ) -> DataFrame:
        """Return the top ``k`` documents for each (``query_id``, ``text``) row.

        Each hit has ``query_id``, a 1-based ``rank``, ``doc_id`` and a ``score`` rounded to six
        decimals. Ties are broken by ascending ``doc_id``. A document must share a term with the
        query to match, so null or blank queries return no hits. Query text is never truncated.
        Queries with a null id are skipped, and duplicate queries each get their own hits.

        Queries are broadcast to the shards in blocks of about ``block_bytes``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        shards = self.shards
        num_docs, num_terms, max_partition = shards.agg(
            F.sum("n_documents"), F.sum("n_terms"), F.max("part")
        ).first()
        hits_path = new_scratch_path(self.spark, "hits")
        empty_df = self.spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(0)
        empty_df.write.parquet(hits_path)
        if num_terms:
            groups = _build_query_groups(queries, self.frequencies, num_docs)
            waves = _split_into_waves(shards, max_partition)
            for block in _iter_query_blocks(groups, block_bytes):
                hits = _search_block(
                    waves, block, empty_df, k, bm25, num_terms / num_docs
                )
                hits.write.mode("append").parquet(hits_path)
        return self.spark.read.parquet(hits_path).select(
            "query_id", "rank", "doc_id", "score"
        )


def build_index(
    docs: DataFrame, folder: str | None = None, shard_documents: int = 8192
) -> SearchIndex:
    """Build an inverted index in a new ``folder``, or in scratch space if none is given.

    Terms are lowercased runs of letters and digits. Rows with a null id are dropped. Null and empty
    texts count as documents with no terms, and duplicate rows count as separate documents.
    """
    texts = select_id_and_text(docs).where(col("doc_id").isNotNull())
    texts, partition_ranks = partition_by_language_and_size(
        texts, shard_documents, _SHARD_BYTES
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_rank = pa.array(
            [partition_ranks[TaskContext.get().partitionId()]], pa.int32()
        )
        for batch in _rebatch(batches, shard_documents, _SHARD_BYTES):
            yield _build_shard(batch).append_column("part", partition_rank)

    index = SearchIndex(
        docs.sparkSession, folder or new_scratch_path(docs.sparkSession, "index")
    )
    _write_shards(
        texts.mapInArrow(build_shards, f"{_SHARDS_SCHEMA}, part int"),
        f"{index.folder}/shards",
    )
    (
        index.shards.select(
            inline(arrays_zip("terms", "list_sizes")).alias("term", "size")
        )
        .groupBy("term")
        .agg(F.sum("size").alias("frequency"))
        .write.parquet(f"{index.folder}/frequencies")
    )
    return index


def _write_shards(shards: DataFrame, path: str) -> None:
    """Write one shard per Parquet row group, so writers and readers buffer only one at a time."""
    options = {"parquet.block.row.count.limit": 1, "parquet.enable.dictionary": False}
    shards.write.options(**options).partitionBy("part").parquet(path)


def _rebatch(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into the largest batches the limits allow, regardless of input batching."""
    chunks = []
    for batch in batches:
        buffer = pa.concat_batches([*chunks[-1:], batch])
        chunks = [
            buffer[start : min(start + max_rows, rows.stop)]
            for rows in arrays.slice_by_weight(
                pc.binary_length(buffer["text"]).to_numpy(), max_bytes
            )
            for start in range(rows.start, rows.stop, max_rows)
        ]
        yield from chunks[:-1]
    yield from chunks[-1:]
    arrays.release_memory()


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the vocabulary and each text's term indices, term counts and distinct term count."""
    words = (split_terms(texts[rows]) for rows in arrays.slice_by_text_bytes(texts))
    hashes, counts, sizes = map(
        np.concatenate, zip(*starmap(arrays.distinct_per_run, words))
    )
    terms, term_indices = np.unique(hashes.view(np.int64), return_inverse=True)
    return terms, term_indices, counts, sizes


def _to_binary(values: np.ndarray, dtype: type = np.int32) -> list[bytes]:
    return [values.astype(dtype).tobytes()]


def _build_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a shard, sorting documents by most frequent term and length to tighten score bounds."""
    terms, term_indices, counts, sizes = _count_terms(batch["text"])
    row_indices = arrays.lengths_to_run_ids(sizes)
    doc_lengths = np.bincount(row_indices, counts, len(batch))
    top_term_keys = np.zeros(len(batch), np.int64)
    np.maximum.at(top_term_keys, row_indices, counts << 32 | term_indices)
    doc_order = np.lexsort([-sizes, top_term_keys & 2**32 - 1])
    doc_indices = np.argsort(doc_order)[row_indices]
    posting_order = np.argsort(term_indices * len(batch) + doc_indices)
    return pa.record_batch(
        {
            "n_documents": [len(batch)],
            "n_terms": [int(counts.sum())],
            "terms": [terms],
            "list_sizes": [np.bincount(term_indices).astype(np.int32)],
            "doc_ids": _to_binary(batch["doc_id"].to_numpy()[doc_order], np.int64),
            "lengths": _to_binary(doc_lengths[doc_order]),
            "documents": _to_binary(doc_indices[posting_order]),
            "counts": _to_binary(counts[posting_order]),
        }
    )


def _load_shard(row: pa.StructScalar, bm25: Bm25, avg_doc_length: float) -> Shard:
    doc_lengths, doc_indices, counts = (
        np.frombuffer(row[name].as_py(), np.int32)
        for name in ("lengths", "documents", "counts")
    )
    length_norms = bm25.k1 * (1 - bm25.b + bm25.b * doc_lengths / avg_doc_length)
    return Shard(
        doc_ids=np.frombuffer(row["doc_ids"].as_py(), np.int64),
        terms=row["terms"].values.to_numpy(),
        list_sizes=row["list_sizes"].values.to_numpy(),
        documents=doc_indices,
        impacts=counts * (bm25.k1 + 1) / (counts + length_norms[doc_indices]),
    )


def _build_query_groups(
    queries: DataFrame, doc_frequencies: DataFrame, num_docs: int
) -> DataFrame:
    """Group queries and attach IDF weights. Terms are joined once per group to avoid key skew."""

    def tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, _MAX_GROUP_QUERIES, _MAX_GROUP_BYTES):
            terms, term_indices, counts, sizes = _count_terms(batch["text"])
            yield pa.record_batch(
                {
                    "terms": [terms],
                    "ids": _to_binary(batch["doc_id"].to_numpy(), np.int64),
                    "sizes": _to_binary(sizes),
                    "term_of": _to_binary(term_indices),
                    "counts": _to_binary(counts),
                }
            )

    texts = select_id_and_text(queries.select(col("query_id").alias("doc_id"), "text"))
    texts = materialize_to_parquet(texts.where(col("doc_id").isNotNull()))
    groups = partition_by_language_and_size(
        texts, _MAX_GROUP_QUERIES, _MAX_GROUP_BYTES
    )[0].mapInArrow(tokenize_queries, _QUERY_GROUPS_SCHEMA)
    groups = materialize_to_parquet(
        groups.withColumn("group", monotonically_increasing_id())
    )
    doc_frequency = coalesce("frequency", lit(0))
    idf = log1p((num_docs - doc_frequency + 0.5) / (doc_frequency + 0.5)).alias("idf")
    idf_weights = (
        groups.select("group", explode("terms").alias("term"))
        .join(doc_frequencies, "term", "left")
        .groupBy("group")
        .agg(sort_array(collect_list(struct("term", idf)))["idf"].alias("idf"))
    )
    return materialize_to_parquet(groups.join(idf_weights, "group"))


def _iter_query_blocks(
    groups: DataFrame, block_bytes: int
) -> Iterator[list[QueryGroup]]:
    """Yield lists of query groups of at most ``block_bytes``, unless a single group is larger."""
    block, buffered_bytes = [], 0
    for row in groups.toLocalIterator():
        sizes, *entries = (
            np.frombuffer(row[name], np.int32)
            for name in ("sizes", "term_of", "counts")
        )
        entries = (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in entries
        )
        ids = np.frombuffer(row["ids"], np.int64)
        group = QueryGroup(
            ids, sizes, *entries, np.array(row["terms"]), np.array(row["idf"])
        )
        group_bytes = sum(field.nbytes for field in group)
        if block and buffered_bytes + group_bytes > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append(group)
        buffered_bytes += group_bytes
    if block:
        yield block


def _split_into_waves(shards: DataFrame, max_partition: int) -> list[DataFrame]:
    """Split the shards into waves of increasing size, starting with one partition per core."""
    waves, start = [], 0
    for wave_index in count():
        end = (
            shards.sparkSession.sparkContext.defaultParallelism
            * _WAVE_GROWTH_FACTOR**wave_index
        )
        waves.append(shards.where(col("part").between(start, end - 1)))
        if end > max_partition:
            return waves
        start = end


def _search_block(
    waves: list[DataFrame],
    block: list[QueryGroup],
    top_hits: DataFrame,
    k: int,
    bm25: Bm25,
    avg_doc_length: float,
) -> DataFrame:
    """Search the waves in order, using each query's k-th best score so far as a pruning threshold.

    Later shards prune more and emit only hits that can still enter the top k, so shuffle volume
    grows with the number of waves rather than the number of shards.
    """
    sc = top_hits.sparkSession.sparkContext
    broadcast_block = sc.broadcast([tuple(group) for group in block])
    thresholds = np.zeros(sum(len(group.ids) for group in block))
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    for wave in waves:
        kth_hits = top_hits.where(col("rank") == k).select("query", "score").toArrow()
        thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
        hits = _search_shards(
            wave, broadcast_block, thresholds, k, bm25, avg_doc_length
        ).union(top_hits.drop("rank"))
        top_hits = materialize_to_parquet(
            hits.withColumn("rank", rank).where(col("rank") <= k)
        )
    broadcast_block.destroy()
    return top_hits


def _search_shards(
    shards: DataFrame,
    block: Broadcast,
    thresholds: np.ndarray,
    k: int,
    bm25: Bm25,
    avg_doc_length: float,
) -> DataFrame:
    """Return each task's top-k hits across its shards. ``query`` is the index within the block."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [QueryGroup(*group) for group in block.value]
        offsets = arrays.lengths_to_offsets([len(group.ids) for group in groups])
        collectors = [
            TopK(k, min_scores) for min_scores in np.split(thresholds, offsets[1:-1])
        ]
        for batch in batches:
            for row in batch.to_struct_array():
                shard = _load_shard(row, bm25, avg_doc_length)
                for group, collector in zip(groups, collectors):
                    shard.search(group, collector)
                del shard
        arrays.release_memory()
        for offset, group, collector in zip(offsets, groups, collectors):
            query_indices, doc_ids, scores = collector.hits()
            columns = [
                query_indices + offset,
                group.ids[query_indices],
                doc_ids,
                scores,
            ]
            yield pa.record_batch(columns, ["query", "query_id", "doc_id", "score"])

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)
