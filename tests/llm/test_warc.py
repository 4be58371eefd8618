"""Tests for writing and reading WARC archives. All pages and corrupt records are synthetic."""

import gzip
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import assert_rows_equal, create_df
from tests.llm.corpus import LONG_TEXT, generate_text
from wellspark.llm.warc_format import (
    WarcFormatError,
    encode_chunked,
    build_http_header,
    extract_http_payload,
    serialize_record,
)
from wellspark.llm.warc_reader import find_archives, read_archives, resolve_revisits
from wellspark.llm.warc_writer import ArchiveLayout, write_archives
from wellspark.sources.scratch import materialize

HTTP_HEADERS = {"Content-Type": "application/http; msgtype=response"}


def pages(spark, rows):
    df = create_df(spark, "page_id long, url string, html string", rows).repartition(2)
    return df.selectExpr("*", "'x' AS payload", "'x' AS key", "'x' AS original")


def make_segment_records(record_id, block, total=None, segment_size=30):
    segments = [
        block[offset : offset + segment_size]
        for offset in range(0, len(block), segment_size)
    ]
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
        **HTTP_HEADERS,
    }
    records = [serialize_record(first_headers, segments[0])]
    for segment_number, segment in enumerate(segments[1:], 2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                total or len(block) if segment_number == len(segments) else None
            ),
        }
        records.append(serialize_record(headers, segment))
    return records


def test_round_trip_with_segments_across_files(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    html_with_delimiters = (
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\U0001f600"
    )
    revisits = [
        (1, "http://a.invalid/", large_html),
        (1, None, large_html),
        (None, None, large_html),
    ]
    responses = [
        *[(7, "http://c.invalid/", large_html)] * 2,
        *((page_id, None, small_html) for page_id in (10, 11)),
        *[(None, None, generate_text(1, 400))] * 2,
        (12, "", None),
        (13, None, ""),
        (-14, None, html_with_delimiters),
        (15, None, LONG_TEXT),
    ]
    layout = ArchiveLayout(chunk_bytes=77, segment_bytes=700, file_bytes=20_000)
    rows = [*revisits, *responses, (16, "http://d.invalid/a b\r\nWARC-Type: x", "")]
    files_df = write_archives(pages(spark, rows), str(tmp_path), layout=layout)
    assert files_df.count() > 4

    records_df = resolve_revisits(
        materialize(read_archives(files_df)), ["page_id", "payload"]
    )
    expected = [
        *(
            (page_id, url, "revisit", None, 7, large_html.encode())
            for page_id, url, _ in revisits
        ),
        *(
            (page_id, url, "response", (html or "").encode(), None, None)
            for page_id, url, html in responses
        ),
        (16, "http://d.invalid/a%20b%0D%0AWARC-Type:%20x", "response", b"", None, None),
    ]
    columns = (
        "page_id",
        "url",
        "record_type",
        "payload",
        "revisited.page_id",
        "revisited.payload",
    )
    assert_rows_equal(records_df, expected, *columns)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path))


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    payload = generate_text(2, 60).encode()
    block = build_http_header() + encode_chunked(payload, 50)
    valid_segments = make_segment_records("whole", block)
    conflicting_segments = make_segment_records("conflict", block.upper())
    records = [
        *valid_segments,
        *valid_segments[3:5],
        *(
            record
            for i, record in enumerate(make_segment_records("gap", block))
            if i != 4
        ),
        *make_segment_records("no end", block)[:-1],
        *make_segment_records("no start", block)[1:],
        *make_segment_records("length", block, total=len(block) + 1),
        *make_segment_records("conflict", block),
        conflicting_segments[6],
        *make_segment_records("framing", block[:-20]),
        serialize_record(
            {"WARC-Type": "continuation", "WARC-Record-ID": "stray"}, b"x"
        ),
        serialize_record(
            {"warc-type": "warcinfo", "WARC-Record-ID": "two\r\n\tlines"}, b"a: b"
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "two words.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    expected = [
        ("whole", payload, None),
        ("two lines", b"a: b", None),
        *(
            (record_id, None, "a segment is missing")
            for record_id in ("gap", "no end", "no start")
        ),
        ("length", None, "the total length is wrong"),
        ("conflict", None, "segments conflict"),
        ("framing", None, "the chunked framing is broken"),
        ("stray", None, "a segment has no origin or number"),
    ]
    result_df = read_archives(find_archives(spark, str(tmp_path)))
    assert_rows_equal(result_df, expected, "record_id", "payload", "defect")


def test_origin_with_many_segments_produces_one_row(spark, tmp_path):
    payload = generate_text(3, 20).encode()
    block = build_http_header() + encode_chunked(payload, 50)
    duplicated_segments = make_segment_records("copied", block)
    records = [
        *duplicated_segments,
        *duplicated_segments[1:] * 300,
        *(make_segment_records("claimed", b"%060d" % i)[1] for i in range(2000)),
        *make_segment_records("large", block + b" "),
    ]
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc").write_bytes(b"".join(records[file_index::3]))
    expected = [
        ("copied", payload, None),
        ("claimed", None, "segments conflict"),
        ("large", None, "the record is too large"),
    ]
    result_df = read_archives(
        find_archives(spark, str(tmp_path)), most_record_bytes=len(block)
    )
    assert_rows_equal(result_df, expected, "record_id", "payload", "defect")


def test_corrupt_files_yield_leading_valid_records_and_an_error_row(spark, tmp_path):
    valid_record = serialize_record({"WARC-Type": "resource"}, b"fine")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-6])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk\r\n" + valid_record)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    defects = (
        "the file ends within a record",
        "no record starts here",
        "the compression is broken",
    )
    expected = [*[(b"fine", None)] * 3, *((None, defect) for defect in defects)]
    assert_rows_equal(
        read_archives(find_archives(spark, str(tmp_path))),
        expected,
        "payload",
        "defect",
    )


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trip(payload, chunk_size):
    assert (
        extract_http_payload(build_http_header() + encode_chunked(payload, chunk_size))
        == payload
    )


def test_accepts_http_framing_variants_and_rejects_malformed_chunks():
    header = b"HTTP/1.1 200 OK\ntransfer-encoding: gzip, Chunked \n\n"
    chunks = b"0A;x=1\n0123456789\r\n1 \r\n!\n00\r\nTrailer: 1\r\n"
    assert extract_http_payload(header + chunks) == b"0123456789!"
    body = b"Transfer-Encoding: chunked\r\n\r\n1\r\n"
    assert extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + body) == body
    for malformed_body in (
        b"",
        b"5\r\nabc",
        b"2\r\nabc\r\n0\r\n\r\n",
        b"f" * 30 + b"\r\n",
    ):
        with pytest.raises(WarcFormatError):
            extract_http_payload(header + malformed_body)


def test_empty_table(spark, tmp_path):
    assert (
        read_archives(write_archives(pages(spark, []), str(tmp_path))).collect() == []
    )
