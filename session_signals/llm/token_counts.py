"""Exact token counts for documents of any length."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from session_signals.llm import arrays
from session_signals.llm.chunks import ChunkBoundaries, Chunking, split_at_boundaries
from session_signals.llm.vocabularies import ENCODE_BLOCK_BYTES, load_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, as if each text were encoded whole.

    Long documents are split into overlapping chunks and tokenized in parallel with offsets. Chunks
    are stitched at boundaries that no token merge can cross and where both chunks have the same
    tokens on either side. If an overlap has no such boundary, the document is re-chunked with wider
    overlaps.

    Each input row produces one output row, even if its id is null or duplicated. Null or empty
    texts have zero counts. ``tokenizer_path`` must be a ``.json`` or ``.model`` file that every
    executor can read.
    """

    def find_boundaries(text: str) -> ChunkBoundaries:
        return load_tokenizer(tokenizer_path).boundaries(text)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, ENCODE_BLOCK_BYTES):
            token_ids = load_tokenizer(tokenizer_path).encode(block["text"])
            yield block.drop_columns("text").append_column(
                "n_tokens", token_ids.value_lengths()
            )

    unchunked_df, stitched_df = split_at_boundaries(docs, find_boundaries, chunking)
    n_bytes = octet_length("text").cast("long")
    stitched_counts_df = stitched_df.groupBy("row", "doc_id").agg(
        F.sum(n_bytes).alias("n_bytes"), F.sum("units").alias("n_tokens")
    )
    return (
        unchunked_df.withColumn("n_bytes", n_bytes)
        .mapInArrow(count_batch_tokens, "doc_id long, n_bytes long, n_tokens long")
        .unionByName(stitched_counts_df.drop("row"))
    )
