"""Parse and serialize the Zstandard frames and WARC records of a ``.warc.zst`` archive."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, skippable frames (first of 16 values) and the dictionary frame.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_RLE_BLOCK_TYPE = 1
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


EMPTY_FRAME = _build_skippable_frame(_SKIPPABLE_FRAME_MAGIC, b"")


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    return _build_skippable_frame(
        _DICTIONARY_FRAME_MAGIC, zstandard.compress(dictionary.as_bytes())
    )


def sha1_label(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    return serialize_header(_VERSIONS[-1], all_fields) + block + _BLANK_LINE


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield the archive's records. Invalid records contain only their location and ``error``.

    Reading continues after an invalid record. Corrupt framing or an invalid dictionary yields a
    single error record and stops the iteration.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(stream, max_bytes):
            if magic == _DICTIONARY_FRAME_MAGIC:
                if offset:
                    raise ArchiveError(
                        "a dictionary frame is not at the start of the file"
                    )
                decompressor = _load_dictionary(frame[8:], max_bytes)
            elif magic == _DATA_FRAME_MAGIC:
                try:
                    record = _parse_record(_decompress(decompressor, frame, max_bytes))
                except (ArchiveError, zstandard.ZstdError) as error:
                    record = {"error": str(error)}
                yield record | {"offset": offset, "frame_bytes": len(frame)}
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


def _iter_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(magic, frame)`` pairs, finding frame ends from headers without decompressing."""

    def read_into_frame(num_bytes: int) -> bytes:
        if len(frame) + num_bytes > max_bytes:
            raise ArchiveError(f"a frame is larger than {max_bytes:,} bytes")
        data = stream.read(num_bytes)
        if len(data) < num_bytes:
            raise ArchiveError("the file ends inside a frame")
        frame.extend(data)
        return data

    while frame := bytearray(stream.read(4)):
        magic = int.from_bytes(frame, "little")
        if magic & ~0xF == _SKIPPABLE_FRAME_MAGIC:
            read_into_frame(int.from_bytes(read_into_frame(4), "little"))
        elif magic == _DATA_FRAME_MAGIC:
            has_checksum = read_into_frame(1)[0] & 4
            read_into_frame(zstandard.frame_header_size(bytes(frame)) - len(frame))
            is_last = False
            while not is_last:
                header = int.from_bytes(read_into_frame(3), "little")
                is_last = header & 1
                block_type = header >> 1 & 3
                block_size = header >> 3
                read_into_frame(1 if block_type == _RLE_BLOCK_TYPE else block_size)
            read_into_frame(4 if has_checksum else 0)
        else:
            raise ArchiveError("no Zstandard frame begins here")
        yield magic, bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"a frame holds more than {max_bytes:,} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary stored either raw or as a standalone zstd frame."""
    if int.from_bytes(content[:4], "little") == _DATA_FRAME_MAGIC:
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _split_header(data: bytes) -> tuple[str, list[str], bytes | None]:
    """Return the first line, unfolded field lines and body (None if there is no blank line)."""
    header, separator, body = data.partition(_BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    return first_line, lines, body if separator else None


def _parse_fields(lines: list[str]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name, comma-joining repeated fields."""
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(data: bytes) -> dict:
    version, lines, rest = _split_header(data)
    if version not in _VERSIONS or rest is None:
        raise ArchiveError("the frame does not begin with a WARC header")
    if not all(re.match(r"[^\s:]+:", line) for line in lines):
        raise ArchiveError("a header line is not a named field")
    fields = _parse_fields(lines)
    record_type = fields.get("warc-type")
    required = [*_MANDATORY_FIELDS]
    required += ["warc-target-uri"] if record_type in _TYPES_WITH_TARGET else []
    required += ["warc-profile"] if record_type == "revisit" else []
    if missing := [name for name in required if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")

    block = rest.removesuffix(_BLANK_LINE)
    length = fields["content-length"]
    if len(block) == len(rest) or not re.fullmatch(f"0*{len(block)}", length):
        raise ArchiveError(f"Content-Length {length} does not match the frame")
    _check_digest(fields, "warc-block-digest", block)

    http_fields, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        _, http_lines, body = _split_header(block)
        http_fields = _parse_fields(http_lines)
        payload = body or b""
    # Skip the payload digest check for revisit, truncated, segmented and transfer-encoded records,
    # whose digest covers different bytes from those stored.
    is_partial = record_type == "revisit" or fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and "transfer-encoding" not in (http_fields or ()):
        _check_digest(fields, "warc-payload-digest", payload)
    return {
        "record_type": record_type,
        "record_id": fields["warc-record-id"],
        "date": _parse_date(fields["warc-date"]),
        "target_uri": fields.get("warc-target-uri"),
        "headers": fields,
        "http_headers": http_fields,
        "payload": payload,
    }


def _parse_date(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        timestamp = None
    if timestamp is None or timestamp.tzinfo is None:
        raise ArchiveError(f"WARC-Date {text} is not a time in UTC")
    return timestamp


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    """Verify a base32 or hex digest field, if it is present and uses a supported algorithm."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise ArchiveError(f"{name} does not match the content")
