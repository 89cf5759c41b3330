"""Test WARC reading and writing with round trips and hand-built valid and corrupt archives."""

import base64
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
import zstandard

from session_signals.llm import queries
from session_signals.llm.warc import read_archives, write_archives
from session_signals.llm.warc_format import read_records
from session_signals.schemas import LONG, STRING, schema
from session_signals.sources.lookups import create_local_df
from tests.helpers import assert_same_rows, collect_rows, write_parquet
from tests.llm.corpus import generate_words

PAGES = schema(page_id=LONG, url=STRING, html=STRING, text=STRING, original=STRING)
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
LIMIT = 2**20


def build_warc_record(block=b"hello"):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
        b"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.com/\r\n"
        b"Note: one\r\n  folded\r\nWARC-Block-Digest: sha256:%s\r\n"
        b"content-length: %d\r\n\r\n%s\r\n\r\n"
    ) % (hashlib.sha256(block).hexdigest().encode(), len(block), block)


DICTIONARY = zstandard.train_dictionary(
    2_000, [build_warc_record(b"page %d" % n) for n in range(200)]
)


def compress_frame(data):
    return zstandard.ZstdCompressor(dict_data=DICTIONARY, write_checksum=True).compress(
        data
    )


def build_archive(*frames, dictionary=DICTIONARY.as_bytes()):
    return (
        DICTIONARY_MAGIC
        + len(dictionary).to_bytes(4, "little")
        + dictionary
        + b"".join(frames)
    )


def read(data):
    return list(read_records(io.BytesIO(data), LIMIT))


def expected_report(pages):
    first_id_by_html = {}
    for page_id, html in sorted(row for row in pages if row[0] is not None):
        first_id_by_html.setdefault(html, page_id)
    for page_id, html in pages:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        original_id = first_id_by_html.get(html, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(html.encode()), digest, *record_fields


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary(pack):
    blocks = [
        b"hello",
        b"",
        b"\0" * 300_000,
        random.Random(0).randbytes(300_000),
        build_warc_record(),
    ]
    extension_frame = b"\x51\x2a\x4d\x18\x02\0\0\0hi"
    frames = [
        compress_frame(build_warc_record(block)) + extension_frame for block in blocks
    ]
    data = build_archive(*frames, dictionary=pack(DICTIONARY.as_bytes()))
    records = read(data)
    assert [row["payload"] for row in records] == blocks
    assert records[0]["headers"]["note"] == "one folded"
    assert data[records[1]["offset"] :][: records[1]["frame_bytes"]] == compress_frame(
        build_warc_record(b"")
    )


def test_dictionary_and_frame_content_size_are_optional():
    minimal_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        build_warc_record()
    )
    assert [row["payload"] for row in read(minimal_frame * 2)] == [
        b"hello"
    ] * 2 and read(b"") == []


@pytest.mark.parametrize(
    ("broken", "error"),
    [
        (
            compress_frame(build_warc_record().replace(b"WARC/1.0", b"HTTP/1.0")),
            "does not begin with a WARC header",
        ),
        (
            compress_frame(build_warc_record().replace(b"WARC-Date", b"Date")),
            "lacks warc-date",
        ),
        (
            compress_frame(build_warc_record().replace(b"2024-01", b"2024-13")),
            "not a time",
        ),
        (
            compress_frame(build_warc_record().replace(b"resource", b"revisit")),
            "lacks warc-profile",
        ),
        (
            compress_frame(build_warc_record().replace(b"Note:", b"Note")),
            "not a named field",
        ),
        (
            compress_frame(build_warc_record().replace(b"length: 5", b"length: 4")),
            "Content-Length 4",
        ),
        (compress_frame(build_warc_record()[:-2]), "Content-Length 5"),
        (compress_frame(build_warc_record() * 2), "Content-Length 5"),
        (
            compress_frame(build_warc_record().replace(b"hello", b"jello")),
            "warc-block-digest",
        ),
        (compress_frame(build_warc_record())[:-4] + b"\0\0\0\0", "checksum"),
        (compress_frame(build_warc_record(b"x" * LIMIT)), "holds more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(broken, error):
    error_record, valid_record = read(
        build_archive(broken, compress_frame(build_warc_record()))
    )
    assert error in error_record["error"] and valid_record["payload"] == b"hello"


@pytest.mark.parametrize(
    ("ending", "error"),
    [
        (compress_frame(build_warc_record())[:-1], "ends inside a frame"),
        (b"junk" + compress_frame(build_warc_record()), "no Zstandard frame"),
        (build_archive(compress_frame(build_warc_record())), "not at the start"),
    ],
    ids=["cut", "junk", "late dictionary"],
)
def test_reports_corrupt_framing_and_stops_reading(ending, error):
    valid_record, error_record = read(
        build_archive(compress_frame(build_warc_record()), ending)
    )
    assert error in error_record["error"] and valid_record["payload"] == b"hello"


def test_read_error_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(compress_frame(build_warc_record()))
    (tmp_path / "empty.warc.zst").touch()
    with pytest.raises(Exception, match="a.warc.zst at byte 0: .*Dictionary mismatch"):
        read_archives(spark, str(tmp_path)).count()
    assert collect_rows(
        read_archives(spark, str(tmp_path), strict=False), "payload"
    ) == [(None,)]


def test_pages_round_trip_with_whole_file_and_streaming_reads(spark, tmp_path):
    rng = random.Random(0)
    output_dir = tmp_path / "a [100%]"
    timestamp = datetime(2024, 1, 2, tzinfo=UTC)
    pages = [
        (n, f"http://example.com/{n}", " ".join(generate_words(rng, 50)), "", "")
        for n in range(300)
    ]
    pages += [
        (n, "http://example.com/\r\nWARC-Type: x", "short", "", "") for n in (300, 301)
    ]
    pages += [(302, None, "<p>é\r\n\r\nWARC/1.1\r\n" * 200_000, "", "")]
    write_archives(
        create_local_df(spark, pages, PAGES).coalesce(2), str(output_dir), 6, timestamp
    )
    assert {path.read_bytes()[:4] for path in output_dir.glob("*.warc.zst")} == {
        DICTIONARY_MAGIC
    }

    sanitized_uris = {
        None: "about:blank",
        pages[300][1]: "http://example.com/%0D%0AWARC-Type:%20x",
    }
    expected = [
        ("response", timestamp, sanitized_uris.get(row[1], row[1]), row[2].encode())
        for row in pages
    ]
    for threshold in (0, 2**30):
        records_df = read_archives(spark, str(output_dir), stream_above_bytes=threshold)
        assert_same_rows(
            collect_rows(records_df, "record_type", "date", "target_uri", "payload"),
            expected,
        )


EDGE_CASE_PAGES = [
    (5, "a"),
    (2, "a"),
    (2, "a"),
    (None, "a"),
    (None, "b"),
    (9, None),
    (8, ""),
    (-1, "A"),
]


@pytest.mark.parametrize("pages", [[], EDGE_CASE_PAGES])
def test_revisit_records_for_edge_case_pages(spark, tmp_path, as_if_large, pages):
    rows = [(page_id, None, html, "extra", "extra") for page_id, html in pages]
    write_parquet(tmp_path / "pages.parquet", rows, PAGES)
    expected = expected_report([(page_id, html or "") for page_id, html in pages])
    assert_same_rows(
        collect_rows(queries.archived_pages(spark, str(tmp_path))), list(expected)
    )


def test_archived_pages_query_on_sample_tables(spark, sample_tables):
    pages = collect_rows(
        queries.read_table(spark, sample_tables, "pages"), "page_id", "html"
    )
    report_df = queries.archived_pages(spark, sample_tables)
    assert_same_rows(collect_rows(report_df), list(expected_report(pages)))
