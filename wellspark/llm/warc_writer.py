"""Write pages to WARC archives, deduplicating large payloads."""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import require_empty_folder, new_file, working_space
from wellspark.llm.texts import text_key, text_or_empty
from wellspark.llm.warc_format import (
    encode_chunked,
    escape_header_uri,
    build_http_header,
    serialize_record,
)
from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "X-Page-ID"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing archives, in bytes.

    Attributes:
        least_revisit_bytes: Smaller payloads are not deduplicated, as a revisit would save little.
        chunk_bytes: The chunk size for HTTP chunked transfer encoding.
        segment_bytes: Larger blocks are split into a first segment and continuation records, which
            may be written to later files.
        file_bytes: A task rolls over to a new file once the current one reaches this size.
    """

    least_revisit_bytes: int = 1000
    chunk_bytes: int = 8 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 256 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with the same large payload, the one with the highest ``page_id`` is written as a
    response and the rest as revisits. Null ids rank lowest. Rows tied for the highest id are all
    responses, and share a record id if they are revisited. Null ``html`` becomes an empty payload,
    and the header for a null id or URL is omitted. Records are timestamped with ``captured_at``,
    which defaults to now.

    ``path`` must be a new or empty folder shared by all executors. Failed tasks may leave orphan
    files there, so the ``manifest`` table (``path``, ``n_records``, ``n_bytes``) is the
    authoritative list of archives. It is written last, and is empty if ``pages`` is empty.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, path).path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
            for record in _serialize_page(page, date, layout)
        )
        for entry in _write_files(records, folder, layout.file_bytes):
            yield pa.RecordBatch.from_pylist([entry])

    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
        # SHA-1 collisions can be crafted, so the payload digest is unsafe as a deduplication key.
        text_key("html").alias("key"),
    )
    with working_space(spark):
        rows = skew_join(
            rows, materialize(_find_revisit_targets(rows, layout)), ["key"], "left"
        )
        rows = rows.drop("key").withColumn("digest", F.sha1("payload"))
        manifest = rows.mapInArrow(
            write_partition, "path string, n_records long, n_bytes long"
        )
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _find_revisit_targets(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the highest ``page_id`` for each payload that is revisited."""
    large_pages = pages.filter(F.octet_length("payload") >= layout.least_revisit_bytes)
    payload_stats = large_pages.groupBy("key").agg(
        F.max("page_id").alias("original"),
        F.min("page_id").alias("least"),
        F.bool_or(F.isnull("page_id")).alias("lacks_id"),
    )
    is_revisited = (F.col("least") < F.col("original")) | F.col("lacks_id")
    return payload_stats.filter(is_revisited).select("key", "original")


def _serialize_page(page: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_uri(page["url"]),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] is not None:
        # The id is deterministic, so any task can derive it no matter which one writes the original.
        uuid_name = f"{date}/{page['original']}/{page['digest']}"
        original_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        if page["page_id"] != page["original"]:
            revisit_headers = {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": original_id,
            }
            yield serialize_record(
                headers | {"WARC-Type": "revisit"} | revisit_headers,
                build_http_header(),
            )
            return
        headers["WARC-Record-ID"] = original_id

    block = build_http_header() + encode_chunked(page["payload"], layout.chunk_bytes)
    segment_bytes = layout.segment_bytes
    first_segment_headers = {
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None
    }
    yield serialize_record(headers | first_segment_headers, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(
            continuation_headers, block[start : start + segment_bytes]
        )


def _write_files(
    records: Iterator[bytes], folder: str, file_bytes: int
) -> Iterator[dict]:
    """Write one gzip member per record, as crawlers do, and yield a manifest entry per file."""
    record = next(records, None)
    while record is not None:
        entry = {
            "path": f"{folder}/{uuid.uuid4().hex}.warc.gz",
            "n_records": 0,
            "n_bytes": 0,
        }
        with new_file(entry["path"]) as stream:
            while record is not None and entry["n_bytes"] < file_bytes:
                entry["n_bytes"] += stream.write(
                    gzip.compress(record, compresslevel=1, mtime=0)
                )
                entry["n_records"] += 1
                record = next(records, None)
        yield entry
