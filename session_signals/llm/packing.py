"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

``tokenize_into_pieces`` tokenises, ``pack_pieces`` assigns each piece a sequence and an offset, and
``build_sequences`` concatenates the token ids into the rows that a trainer reads.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from session_signals.llm import arrays
from session_signals.llm.texts import select_id_and_text
from session_signals.llm.vocabularies import ENCODE_BLOCK_BYTES, load_tokenizer
from session_signals.sources.scratch import materialize_to_parquet

SEQUENCE_LENGTH = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCE_BITS = 24
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split into pieces of at most ``capacity`` ids.

    Each row has the ``doc_id``, the piece's ``start`` and ``length``, the document's total token
    count ``doc_tokens``, and the piece's ``ids`` as little-endian unsigned 32-bit integers. A null
    or empty text yields only ``end_id``. Null or duplicate ``doc_id`` values get no special handling.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, ENCODE_BLOCK_BYTES):
            encoded = load_tokenizer(tokenizer_path).encode(block["text"])
            token_counts = encoded.value_lengths().to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
                token_counts.cumsum(),
                end_id,
            )
            piece_counts = token_counts // capacity + 1
            doc_indices = arrays.lengths_to_run_ids(piece_counts)
            starts = (
                arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * capacity
            )
            doc_tokens = token_counts[doc_indices] + 1
            lengths = np.minimum(doc_tokens - starts, capacity)
            pieces = np.split(ids, lengths.cumsum()[:-1])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens,
                    "ids": [piece.tobytes() for piece in pieces],
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``.

    Rows are randomly assigned to groups of about ``group_size``, regardless of their values, and
    each group is packed independently. Sequence ids are unique but not consecutive, and the same
    input files and seed give the same packing. Existing ``sequence_id`` and ``offset`` columns are
    overwritten and all others are preserved. A null length counts as 0; an out-of-range length
    raises an error.
    """
    if not 0 < group_size < 2 ** (_SEQUENCE_BITS - 1):
        raise ValueError(
            f"group_size must lie between 1 and {2 ** (_SEQUENCE_BITS - 1):,}"
        )
    piece = struct("*").alias("piece")
    keyed_df = materialize_to_parquet(
        pieces.drop("sequence_id", "offset").select(
            piece, xxhash64(monotonically_increasing_id(), lit(seed)).alias("lot")
        )
    )
    num_groups = max(1, ceil(keyed_df.count() / group_size))

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("lot", "ascending")])
        bins, offsets = first_fit(rows["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) + (key[0].as_py() << _SEQUENCE_BITS)
        return pa.table(
            {"piece": rows["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType([keyed_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        keyed_df.withColumn("length", coalesce("piece.length", lit(0)))
        .groupBy(pmod("lot", lit(num_groups)).alias("group"))
        .applyInArrow(pack_group, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin that fits it, and return the bins and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree, so finding and updating a bin take logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} ids does not fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, ``n_tokens`` before padding, and ``pieces``.

    A sequence is padded to ``capacity`` unless its length is a power of two. ``pieces`` lists
    ``offset``, ``length`` and ``doc_id``, which a trainer uses to build attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(
            lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
