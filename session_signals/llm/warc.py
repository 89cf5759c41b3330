"""Read and write Zstandard-compressed web archives (``.warc.zst``), one task per file."""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from session_signals.llm import arrays, warc_format
from session_signals.llm.texts import sanitize_text
from session_signals.operators.skew import join_lookup
from session_signals.sources.files import Files, literal_path

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_PAGE_ID_FIELD = "Refers-To-Page-ID"

_RECORDS_SCHEMA = (
    "path string, offset long, frame_bytes long, record_type string, record_id string, "
    "date timestamp, target_uri string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)
# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 2**15


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = 256 * 2**20,
    stream_above_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Read all ``.warc.zst`` files under ``folder`` into a DataFrame with one row per record.

    A file's dictionary is loaded from its leading skippable frame, if present, and each data frame
    must contain one record. Checksums, mandatory fields, lengths and digests are validated. Invalid
    data fails the job or, if ``strict`` is false, produces a row with only its location and
    ``error``. Keys in ``headers`` and ``http_headers`` are lowercase. Empty files and folders
    produce no rows.

    Spark loads small files into memory in full. Files larger than ``stream_above_bytes`` are
    streamed frame by frame, which requires PyArrow to have access to their file system.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(path: str, content: pa.Scalar) -> Iterator[dict]:
        source = (
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else _open_stream(path)
        )
        with io.BufferedReader(source, arrays.BLOCK_BYTES) as stream:
            for record in warc_format.read_records(stream, max_record_bytes):
                if strict and "error" in record:
                    location = f"{path} at byte {record['offset']}"
                    raise warc_format.ArchiveError(f"{location}: {record['error']}")
                yield record | {"path": path}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in _blocks(iter_records(path, content), _record_size):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", f"*{SUFFIX}").load(literal_path(folder))
    small_df = files.where(col("length") <= stream_above_bytes).select(
        "path", "content"
    )
    large_df = files.where(col("length") > stream_above_bytes).select("path")
    return small_df.unionByName(large_df, allowMissingColumns=True).mapInArrow(
        read_partition, schema
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes a response record and the others become revisit records that refer to it.
    Rows sharing that smallest ID are also responses, and null IDs sort last. Null HTML is written
    as an empty payload, and a null or empty URL as ``about:blank``. ``date`` defaults to now.

    Each task trains a compression dictionary and writes one file. Spark commits the files, so
    failed or retried tasks leave no partial output.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for block in arrays.iter_text_blocks(batches)
            for row in block.to_pylist()
        )
        for frames in _iter_archive_parts(
            _build_page_record(row, timestamp) for row in rows
        ):
            yield pa.record_batch({"frames": [frames]})

    parts = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
        compress, "frames binary"
    )
    # The text writer copies bytes verbatim. Use an empty skippable frame as the line separator,
    # since all readers ignore it.
    writer = parts.select(col("frames").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(folder, compression="none", lineSep=warc_format.EMPTY_FRAME.decode())
    files = Files(pages.sparkSession)
    for name in files.names(folder):
        files.move(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{SUFFIX}")


def _open_stream(path: str) -> pa.NativeFile:
    fs, fs_path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
    return fs.open_input_stream(fs_path, compression=None)


def _record_size(record: dict) -> int:
    return len(record.get("payload", b"")) + 1024


def _blocks[T](items: Iterable[T], size_fn: Callable[[T], int]) -> Iterator[list[T]]:
    block, block_bytes = [], 0
    for item in items:
        block.append(item)
        block_bytes += size_fn(item)
        if block_bytes >= arrays.BLOCK_BYTES:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the smallest page ID among the rows that share a payload.

    It is null for payloads that are unique or smaller than ``min_revisit_bytes``.
    """
    pages = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("text"),
    ).withColumn("payload_key", sha2("text", 256))
    originals = (
        pages.groupBy("payload_key")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = when(octet_length("text") >= min_revisit_bytes, col("original"))
    return join_lookup(pages, originals, "payload_key", "copies").withColumn(
        "original", original
    )


def _build_page_record(page: dict, timestamp: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page_id} {page['payload_key']} {timestamp}').urn}>"

    payload = page["text"].encode()
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(page["url"], safe="%/:?#[]@!$&'()*+,;=")
        or "about:blank",
        "WARC-Payload-Digest": warc_format.sha1_label(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(page["original"])
        fields[ORIGINAL_PAGE_ID_FIELD] = page["original"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.serialize_header("HTTP/1.1 200 OK", http_fields)
    return warc_format.serialize_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _iter_archive_parts(records: Iterable[bytes]) -> Iterator[bytes]:
    """Yield an archive in parts: a dictionary trained on the first records, then data frames."""
    blocks = _blocks(records, len)
    sample = next(blocks, None)
    if sample is None:
        return
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, sample, k=256, d=8, steps=1
        )
        yield warc_format.build_dictionary_frame(dictionary)
    except zstandard.ZstdError:
        # Training fails with too few records, and the dictionary is optional in this format.
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for block in chain([sample], blocks):
        yield b"".join(map(compressor.compress, block))
