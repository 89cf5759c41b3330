"""Split long texts into segments that can be tokenised independently without changing the result.

Each text is split into overlapping chunks that are scanned in parallel. A scan that starts mid-word
is initially misaligned with a scan of the full text. Once it reaches a boundary that the previous
chunk also found, the two scans agree from there on, so that boundary becomes their split point. The
first chunk is always aligned, so a text is segmented correctly if every pair of adjacent chunks has
a split point. Other texts are retried with larger overlaps, up to a single chunk if necessary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    lag,
    lead,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    shiftright,
    try_element_at,
)

from session_signals.llm.texts import select_id_and_text
from session_signals.operators.skew import broadcast_if_small
from session_signals.sources.scratch import materialize_to_parquet

_BOUNDARY_SIGNATURE_BITS = 32
_WIDENING_FACTOR = 16
_MIN_OVERLAP = 16
_SCAN_SCHEMA = "head map<long, long>, tail map<long, long>, units long"


@dataclass(frozen=True)
class Chunking:
    """Chunks start every ``chars`` characters and overlap the next by ``overlap`` characters."""

    chars: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not _MIN_OVERLAP <= self.overlap <= self.chars:
            raise ValueError(
                f"the overlap must lie between {_MIN_OVERLAP} and the chunk size"
            )

    def widened(self) -> "Chunking":
        overlap = self.overlap * _WIDENING_FACTOR
        return Chunking(max(self.chars, overlap), overlap)


class ChunkBoundaries(NamedTuple):
    """The candidate split points in a chunk containing ``units`` tokens or pre-tokens.

    Each has a character offset (``positions``), a count of preceding units (``units_before``) and a
    32-bit signature (``marks``) that must also match for two scans to agree on the boundary.
    """

    positions: np.ndarray
    units_before: np.ndarray
    marks: np.ndarray
    units: int


BoundaryScanner = Callable[[str], ChunkBoundaries]


class DocumentSegments(NamedTuple):
    """Short documents left intact, and long documents split into segments.

    ``whole`` contains ``doc_id`` and ``text`` for documents that fit in a single chunk.
    ``stitched`` contains the segments of all other documents; concatenating them in ``chunk`` order
    restores the text. ``row`` identifies a document even if its id is null or duplicated, and
    ``units`` is the number of tokens or pre-tokens in the segment.
    """

    whole: DataFrame
    stitched: DataFrame


def split_at_boundaries(
    docs: DataFrame, scanner: BoundaryScanner, chunking: Chunking
) -> DocumentSegments:
    """Split documents into segments. Only documents spanning multiple chunks are shuffled."""
    texts = select_id_and_text(docs)
    fits_one_chunk = length("text") <= chunking.chars + chunking.overlap
    pending = materialize_to_parquet(
        texts.where(~fits_one_chunk).withColumn("row", monotonically_increasing_id())
    )
    segment_dfs = []
    while True:
        chunks = materialize_to_parquet(
            _scan_boundaries(
                _split_overlapping_chunks(pending, chunking), scanner, chunking
            )
        )
        spans = materialize_to_parquet(_compute_chunk_spans(chunks, chunking))
        segment_text = col("text").substr(col("start") + 1, col("end") - col("start"))
        segment_dfs.append(
            chunks.drop("scan")
            .join(broadcast_if_small(spans.where("aligned")), ["row", "chunk"])
            .select("row", "doc_id", "chunk", segment_text.alias("text"), "units")
        )
        unaligned = spans.where(~col("aligned"))
        if unaligned.isEmpty():
            return DocumentSegments(
                texts.where(fits_one_chunk), reduce(DataFrame.unionByName, segment_dfs)
            )
        pending = materialize_to_parquet(pending.join(unaligned, "row", "left_semi"))
        chunking = chunking.widened()


def _split_overlapping_chunks(texts: DataFrame, chunking: Chunking) -> DataFrame:
    stride = chunking.chars
    chunk_length = chunking.chars + chunking.overlap

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, value in enumerate(batch["text"]):
                text = value.as_py()
                starts = range(0, max(1, len(text) - chunking.overlap), stride)
                chunks = pa.array(
                    [text[start : start + chunk_length] for start in starts], value.type
                )
                keys = batch.select(["row", "doc_id"]).take([row_index] * len(starts))
                chunk_keys = keys.append_column("chunk", pa.array(range(len(starts))))
                yield chunk_keys.append_column("text", chunks)

    chunks = texts.mapInArrow(
        split_batches, "row long, doc_id long, chunk long, text string"
    )
    return chunks.repartition("row", "chunk")


def _scan_boundaries(
    chunks: DataFrame, scanner: BoundaryScanner, chunking: Chunking
) -> DataFrame:
    """Add a ``scan`` column mapping the boundaries in both overlaps to their preceding unit counts."""
    # Use only the middle half of each overlap, where both scans have enough context on either side.
    margin = chunking.overlap // 4

    def get_overlap_boundaries(
        boundaries: ChunkBoundaries, start: int
    ) -> list[tuple[int, int]]:
        offsets = boundaries.positions - start
        in_range = (offsets >= margin) & (offsets <= chunking.overlap - margin)
        keys = (
            offsets[in_range] << _BOUNDARY_SIGNATURE_BITS | boundaries.marks[in_range]
        )
        return list(
            dict(zip(keys.tolist(), boundaries.units_before[in_range].tolist())).items()
        )

    @arrow_udf(_SCAN_SCHEMA)
    def scan_chunks(texts: pa.Array) -> pa.Array:
        map_type = pa.map_(pa.int64(), pa.int64())
        return pa.array(
            [
                (
                    get_overlap_boundaries(boundaries, 0),
                    get_overlap_boundaries(boundaries, chunking.chars),
                    boundaries.units,
                )
                for boundaries in (scanner(text.as_py()) for text in texts)
            ],
            pa.struct({"head": map_type, "tail": map_type, "units": pa.int64()}),
        )

    return chunks.withColumns({"chars": length("text"), "scan": scan_chunks("text")})


def _compute_chunk_spans(chunks: DataFrame, chunking: Chunking) -> DataFrame:
    """Return each chunk's span between split points, and whether its whole document is aligned."""
    chunk_window = Window.partitionBy("row").orderBy("chunk")
    next_head = lead("head").over(chunk_window)
    first_shared_boundary = array_min(
        array_intersect(map_keys("tail"), map_keys(next_head))
    )
    split_points = (
        chunks.select("row", "chunk", "chars", "scan.*")
        .withColumns({"is_last": next_head.isNull(), "closing": first_shared_boundary})
        .withColumn("opening", lag("closing").over(chunk_window))
    )
    start_boundary = col("opening")
    end_boundary = col("closing")
    units_before_end = coalesce(try_element_at("tail", end_boundary), "units")
    units_before_start = coalesce(try_element_at("head", start_boundary), lit(0))
    has_valid_end = col("is_last") | end_boundary.isNotNull()
    return split_points.select(
        "row",
        "chunk",
        coalesce(shiftright(start_boundary, _BOUNDARY_SIGNATURE_BITS), lit(0)).alias(
            "start"
        ),
        coalesce(
            shiftright(end_boundary, _BOUNDARY_SIGNATURE_BITS) + chunking.chars, "chars"
        ).alias("end"),
        (units_before_end - units_before_start).alias("units"),
        bool_and(has_valid_end).over(Window.partitionBy("row")).alias("aligned"),
    )
