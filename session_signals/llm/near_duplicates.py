"""Near-duplicate detection using SuperMinHash LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one graph node.
2. Nodes that share a signature band fall into the same LSH bucket and become candidates.
3. Each candidate is assigned a leader: the best-connected node in its buckets. Candidates with the
   same leader are compared with it and with each other in bounded-size groups (cells), which finds
   most edges in linear time.
4. Buckets that still contain disconnected nodes are split into tiles for pairwise signature
   comparison. Pairs that could reach the threshold are verified in a second round of cells. Buckets
   are never truncated.
5. Each cell emits a union-find forest instead of all matching pairs, and the forests are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import floor, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from session_signals.llm import arrays
from session_signals.llm.superminhash import (
    NUM_SLOTS,
    compute_band_buckets,
    build_shingle_sets,
    compute_signatures,
)
from session_signals.llm.texts import select_id_and_text, sanitize_text
from session_signals.operators.components import connected_components
from session_signals.operators.skew import broadcast_if_small, join_lookup
from session_signals.sources.scratch import (
    materialize,
    materialize_to_parquet,
    temporary_scratch,
)

_FALSE_NEGATIVE_RATE = 1e-5
_MARGIN_STDDEVS = 5.5
_SHINGLE_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``percent`` percent. ``block_texts`` and ``block_bytes`` bound the work per task without
    affecting the matches: a cell or tile holds at most about twice that many texts or bytes.
    """

    words: int = 5
    percent: int = 80
    block_texts: int = 512
    block_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if self.words < 1 or not 5 <= self.percent <= 100:
            raise ValueError("words must be positive and percent between 5 and 100")

    @property
    def band_height(self) -> int:
        """The most rows per LSH band with a false negative rate of at most 1e-5 at the threshold."""
        return max(
            rows_per_band
            for rows_per_band in range(1, NUM_SLOTS + 1)
            if (1 - (self.percent / 100) ** rows_per_band)
            ** (NUM_SLOTS // rows_per_band)
            <= _FALSE_NEGATIVE_RATE
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of equal signature slots. About 1 in 10 million matches has fewer."""
        threshold = self.percent / 100
        return floor(
            NUM_SLOTS * threshold
            - _MARGIN_STDDEVS * sqrt(NUM_SLOTS * threshold * (1 - threshold))
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id
    is kept. Matches are verified on the full sets of 64-bit shingle hashes. Null or blank text has
    no shingles and matches nothing. Each row is treated as a separate document, even if its id is
    null or duplicated; ``component_id`` is null only if every id in the component is null.
    """
    return _assign_components(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Exact duplicates of the kept row are reduced to one copy. Rows with null or blank text are
    always kept.
    """
    duplicate_keys = materialize_to_parquet(
        _assign_components(docs, config)
        .where(col("n_shingles") > 0)
        .groupBy("row_key", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )

    def join_on_row_key(rows: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(rows.select("row_key"))
        return docs.join(keys, _row_key() == keys["row_key"], how)

    unique_docs = join_on_row_key(duplicate_keys, "left_anti")
    repeated_kept_keys = duplicate_keys.where("kept")
    if repeated_kept_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_row_key(repeated_kept_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that is stable across scans."""
    id_string = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(sha2(concat(id_string, lit(" "), sanitize_text("text")), 256))


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    keyed_docs = select_id_and_text(docs).withColumn("row_key", _row_key())
    sketches = _compute_sketches(keyed_docs, config)
    sketches = materialize_to_parquet(
        sketches.withColumn("row", monotonically_increasing_id())
    )
    # Empty shingle sets match nothing, so give each a unique key, which also avoids a hot key.
    empty_set_key = when(
        col("n_shingles") == 0, col("row").cast("string").cast("binary")
    )
    sketches = sketches.withColumn("set_key", coalesce(empty_set_key, "set_key"))
    duplicate_sets = materialize_to_parquet(
        sketches.groupBy("set_key")
        .agg(F.min("row").alias("first_row"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    rows = join_lookup(sketches, duplicate_sets, "set_key", "copies")
    rows = rows.withColumn("node", coalesce("first_row", "row"))
    nodes = rows.where((col("row") == col("node")) & (col("n_shingles") > 0))

    with temporary_scratch(docs.sparkSession):
        roots = materialize(
            connected_components(_find_edges(nodes, keyed_docs, config))
        )
    # Include heavily duplicated nodes even without a parent, so the join can handle their skew.
    roots = roots.join(duplicate_sets, col("child") == col("first_row"), "full")
    roots = roots.select(
        coalesce("child", "first_row").alias("node"), "parent", "copies"
    )
    rows = join_lookup(rows, roots, "node", "copies")
    root = coalesce("parent", "node").alias("root")
    rows = materialize_to_parquet(rows.select("doc_id", "n_shingles", "row_key", root))

    components = rows.groupBy("root").agg(
        F.min("doc_id").alias("name"), count("*").alias("members")
    )
    component_id = coalesce("name", "doc_id")
    return join_lookup(
        rows, components.where(col("members") > 1), "root", "members"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "row_key",
    )


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with its shingle set size and digest, LSH buckets and 8-bit signature slots."""
    rows_per_band = config.band_height

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            shingle_sets = build_shingle_sets(block["text"], config.words)
            signatures = compute_signatures(shingle_sets)
            spans = pairwise(arrays.lengths_to_offsets(shingle_sets.sizes).tolist())
            yield pa.record_batch(
                {name: block[name] for name in ("doc_id", "row_key", "n_bytes")}
                | {
                    "n_shingles": shingle_sets.sizes,
                    "set_key": [
                        xxhash.xxh3_128_digest(shingle_sets.hashes[start:end])
                        for start, end in spans
                    ],
                    "buckets": list(compute_band_buckets(signatures, rows_per_band)),
                    "signature": [row.tobytes() for row in signatures.astype(np.uint8)],
                }
            )

    return keyed_docs.withColumn("n_bytes", octet_length("text")).mapInArrow(
        sketch_batches,
        "doc_id long, row_key binary, n_bytes int, n_shingles long, set_key binary, "
        "buckets array<long>, signature binary",
    )


def _find_edges(
    nodes: DataFrame, keyed_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from ``child`` to a smaller ``parent`` that span the match graph's components."""
    bucket_members = _find_shared_buckets(nodes)
    node_attributes = nodes.select("node", "row_key", "n_bytes", "signature")
    candidates = _select_leaders(bucket_members).join(node_attributes, "node")
    candidates = _assign_blocks(
        materialize_to_parquet(candidates), col("leader"), "home", config
    )
    candidate_keys = broadcast_if_small(candidates.select("row_key", "node"))
    texts = materialize_to_parquet(
        keyed_docs.join(candidate_keys, "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    followers = candidates.where(col("node") != col("leader"))
    cell = col("home").alias("cell")
    leaders = candidates.select(
        cell, col("leader").alias("node"), lit(True).alias("leads")
    )
    cells = leaders.distinct().union(followers.select(cell, "node", lit(False)))
    first_pass_edges = materialize_to_parquet(_verify_candidates(cells, texts, config))

    # Put nodes connected to their leader in separate blocks from the few that are not.
    candidates = candidates.join(first_pass_edges, "node", "left")
    candidates = candidates.withColumn("root", coalesce("root", "node"))
    group_key = xxhash64("leader", col("root") == col("leader"))
    candidates = _assign_blocks(
        materialize_to_parquet(candidates), group_key, "block", config
    )
    candidates = materialize_to_parquet(_assign_bitmap_positions(candidates))
    cell_bitmaps = _assign_candidate_cells(
        _build_tiles(bucket_members, candidates, config), config
    )
    cell_members = cell_bitmaps.join(candidates, "word").where(
        col("bits").bitwiseAND(col("bit")) != 0
    )
    cells = cell_members.select("cell", "node", lit(False).alias("leads"))
    edges = first_pass_edges.union(_verify_candidates(cells, texts, config))
    return edges.select(
        greatest("node", "root").alias("child"), least("node", "root").alias("parent")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size`` for buckets with more than one node."""
    bucket_members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = bucket_members.groupBy("bucket").count().where(col("count") > 1)
    bucket_members = join_lookup(
        bucket_members, bucket_sizes.withColumn("size", col("count")), "bucket", "count"
    )
    return materialize_to_parquet(bucket_members.where(col("size").isNotNull()))


def _select_leaders(bucket_members: DataFrame) -> DataFrame:
    """Select each node's ``leader``: the node in its buckets with the largest total bucket size."""
    best_leader = F.max(struct("reach", "leader")).alias("best")
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    bucket_leaders = (
        bucket_members.select(
            "bucket", total_bucket_size.alias("reach"), col("node").alias("leader")
        )
        .groupBy("bucket")
        .agg(best_leader, count("*").alias("count"))
        .select("bucket", "best.*", "count")
    )
    leader_candidates = join_lookup(bucket_members, bucket_leaders, "bucket", "count")
    return (
        leader_candidates.groupBy("node").agg(best_leader).select("node", "best.leader")
    )


def _assign_blocks(
    nodes: DataFrame, group_key: Column, output_col: str, config: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group into blocks of bounded node count and bytes, as ``output_col``."""
    nodes = nodes.withColumn("family", group_key)
    block_fraction = greatest(
        col("n_bytes") / config.block_bytes, lit(1 / config.block_texts)
    )
    large_groups = (
        nodes.groupBy("family")
        .agg(ceil(F.sum(block_fraction)).alias("blocks"), count("*").alias("count"))
        .where(col("blocks") > 1)
    )
    block_id = xxhash64("family", pmod(xxhash64("node"), coalesce("blocks", lit(1))))
    return (
        join_lookup(nodes, large_groups, "family", "count")
        .withColumn(output_col, block_id)
        .drop("blocks")
    )


def _assign_bitmap_positions(nodes: DataFrame) -> DataFrame:
    """Assign each node one ``bit`` in a 64-bit ``word`` of its block's bitmap."""
    index_in_block = row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("seat") % 64)
    word_id = xxhash64("block", F.floor(col("seat") / 64))
    return nodes.withColumn("seat", index_in_block).withColumns(
        {"word": word_id, "bit": bit_mask}
    )


def _build_tiles(
    bucket_members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split unresolved buckets into tiles so that every unresolved pair shares a tile.

    Each bucket is a tiled self-join. The right side holds all its nodes, hashed across the grid's
    columns. The left side holds only nodes outside its largest connected component, hashed across
    the rows, so a huge component of near-duplicates is never compared with itself.
    """
    passthrough_cols = "root", "home", "block", "word", "bit", "signature"
    bucket_members = bucket_members.join(
        candidates.select("node", *passthrough_cols), "node"
    )
    grids = (
        bucket_members.groupBy("bucket", "root")
        .agg(
            count("*").alias("count"),
            F.min("home").alias("low"),
            F.max("home").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.max(struct("count", "root")).alias("largest"),
            (F.min("low") != F.max("high")).alias("spans_homes"),
        )
        .withColumn("outside", col("count") - col("largest.count"))
        .withColumn("is_open", col("spans_homes") & (col("outside") > 0))
        # Include large buckets even if they are resolved, so the join can handle their skew.
        .where(col("is_open") | (col("count") > config.block_texts))
        .select(
            "bucket",
            "count",
            "is_open",
            col("largest.root").alias("largest"),
            ceil(col("outside") / config.block_texts).alias("rows"),
            ceil(col("count") / config.block_texts).alias("columns"),
        )
    )
    num_rows = col("rows")
    num_columns = col("columns")
    tile = col("tile")
    is_outside_largest = col("root") != col("largest")
    node_row = pmod(xxhash64("node"), num_rows)
    node_column = pmod(xxhash64("node"), num_columns)
    column_tiles = sequence(node_column, num_rows * num_columns - 1, num_columns)
    row_tiles = sequence(node_row * num_columns, (node_row + 1) * num_columns - 1)
    node_tiles = when(
        is_outside_largest, array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    return (
        join_lookup(bucket_members, grids, "bucket", "count")
        .where("is_open")
        .withColumn("tile", explode(node_tiles))
        .withColumn(
            "left", is_outside_largest & (F.floor(tile / num_columns) == node_row)
        )
        .withColumn("right", tile % num_columns == node_column)
        .select("bucket", "tile", "left", "right", *passthrough_cols)
    )


def _assign_candidate_cells(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign both nodes of each candidate pair to the ``cell`` for their pair of blocks.

    Similar nodes collide in many bands, so assignments are shuffled as bitmaps (``bits`` per
    ``word``) and deduplicated with a bitwise OR.
    """
    min_matching_slots = config.least_agreement

    def build_cell_bitmaps(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        root, home, block, word, bit = (
            tile[name].to_numpy() for name in ("root", "home", "block", "word", "bit")
        )
        left, right = (np.flatnonzero(tile[side]) for side in ("left", "right"))
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(-1, NUM_SLOTS)
        is_candidate = (
            _count_matching_slots(signatures[left], signatures[right])
            >= min_matching_slots
        )
        is_candidate &= (root[left, None] != root[right]) & (
            home[left, None] != home[right]
        )
        if not is_candidate.any():
            return
        for source, target, pair_mask in (
            (left, right, is_candidate),
            (right, left, is_candidate.T),
        ):
            block_starts = arrays.run_starts(block[target])
            word_starts = arrays.run_starts(word[source])
            node_bits = (
                np.logical_or.reduceat(pair_mask, block_starts, axis=1)
                * bit[source, None]
            )
            bits = np.bitwise_or.reduceat(node_bits, word_starts, axis=0)
            rows, columns = np.nonzero(bits)
            source_indices = source[word_starts[rows]]
            cell_ids = block[source_indices] + block[target[block_starts[columns]]]
            yield pa.record_batch(
                {
                    "cell": cell_ids,
                    "word": word[source_indices],
                    "bits": bits[bits != 0],
                }
            )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in arrays.iter_groups(batches, ["bucket", "tile"]):
            yield from build_cell_bitmaps(tile)

    return (
        tiles.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "block", "word")
        .mapInArrow(search_tiles, "cell long, word long, bits long")
        .groupBy("cell", "word")
        .agg(bit_or("bits").alias("bits"))
    )


def _count_matching_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the equal slots for every pair of a left and a right signature."""
    counts = np.empty((len(left), len(right)), np.int16)
    batch_size = _PAIR_BATCH_SIZE // (len(right) + 1) + 1
    for start in range(0, len(left), batch_size):
        is_equal = left[start : start + batch_size, None] == right
        counts[start : start + batch_size] = is_equal.view(np.uint8).sum(
            axis=2, dtype=np.uint8
        )
    return counts


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute exact Jaccard similarity within each cell and map matched ``node`` ids to a ``root``.

    A node flagged with ``leads`` is always the root of its component within the cell.
    """

    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in arrays.iter_groups(batches, ["cell"]):
            hashes, sizes = build_shingle_sets(cell["text"], config.words)
            intersection_sizes = _intersection_sizes(hashes, sizes)
            union_sizes = sizes[:, None] + sizes - intersection_sizes
            roots = _union_find(
                100 * intersection_sizes >= config.percent * union_sizes
            )
            nodes = cell["node"].to_numpy()
            has_parent = roots != np.arange(len(roots))
            if has_parent.any():
                yield pa.record_batch(
                    {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
                )

    return (
        texts.join(broadcast_if_small(materialize_to_parquet(cells)), "node")
        .repartition("cell")
        .sortWithinPartitions("cell", desc("leads"), "node")
        .mapInArrow(verify_cells, "node long, root long")
    )


def _intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, using incidence matrix products."""
    _, shingle_ids, doc_frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    entries = np.flatnonzero(is_shared[shingle_ids])
    columns = (is_shared.cumsum() - 1)[shingle_ids[entries]]
    rows = arrays.lengths_to_run_ids(sizes)[entries]
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, num_shared - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _union_find(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    src, dst = np.nonzero(adjacency)
    while (needs_merge := roots[src] > roots[dst]).any():
        np.minimum.at(roots, roots[src[needs_merge]], roots[dst[needs_merge]])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
