"""Read WARC archives and reassemble segmented records.

Each task streams one file at a time. Unsegmented records pass straight through. Only segments are
materialized, because they can be spread across files. Their numbers and sizes are aggregated by
origin record and validated against its declared total length. Payloads are then collected and
sorted for valid records only, so no task holds more than one record's length, however many segments
reference it. Files are scanned twice, once for unsegmented records and once for segments, which is
cheaper than materializing or shuffling all payloads.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wellspark.functions.logic import first_matching_label
from wellspark.llm.rows import unnest_row, nest_row
from wellspark.llm.storage import open_stream
from wellspark.llm.warc_format import (
    WarcFormatError,
    extract_http_payload,
    read_records,
    parse_int64,
)
from wellspark.llm.warc_writer import PAGE_ID_HEADER
from wellspark.operators.joins import two_sided_skew_left_join, skew_join
from wellspark.operators.ranking import LARGEST_TEXT_BYTES, first_per_key
from wellspark.sources.scratch import materialize

_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_TEXT_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
}
_RECORD_FIELDS = {
    "path": pa.string(),
    **dict.fromkeys(_TEXT_HEADERS, pa.string()),
    "page_id": pa.int64(),
    "payload": pa.binary(),
    "defect": pa.string(),
}
_SEGMENT_FIELDS = {
    **_RECORD_FIELDS,
    "origin": pa.string(),
    "number": pa.int64(),
    "total": pa.int64(),
}


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file in a folder or glob, for archives without a manifest."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path")


def read_archives(
    files: DataFrame, most_record_bytes: int = LARGEST_TEXT_BYTES
) -> DataFrame:
    """Read one row per logical record from the plain or gzipped archives in the ``path`` column.

    ``payload`` is the de-chunked body for HTTP messages, the full content block for other records,
    and null for revisits. Missing headers are null. Identical segments are deduplicated.

    Corrupt data never fails the job or is silently dropped: it produces a row with a null payload
    and a ``defect``. This covers missing or conflicting segments, an incorrect total length and
    malformed framing. The unreadable remainder of a file is reported the same way, in one extra row.

    Args:
        most_record_bytes: Segmented records above this total size are also flagged with a defect.
            Defaults to the maximum size of a single Spark value.

    Returns:
        ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``,
        ``declared_digest``, ``refers_to_id``, ``page_id``, ``payload`` and ``defect``.
    """
    paths = files.select("path").dropna()
    paths = paths.repartition(max(1, paths.count()))

    def scan(segmented: bool, fields: dict[str, pa.DataType]) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_paths = (
                path for batch in batches for path in batch["path"].to_pylist()
            )
            rows = (row for path in file_paths for row in _read_raw_records(path))
            rows = (row for row in rows if ("origin" in row) == segmented)
            return _to_record_batches(
                rows if segmented else map(_decode_http_record, rows), fields
            )

        return paths.mapInArrow(read_partition, from_arrow_schema(pa.schema(fields)))

    return scan(False, _RECORD_FIELDS).union(
        _reassemble_segments(scan(True, _SEGMENT_FIELDS), most_record_bytes)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``revisited`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for other record types and when the target is not in ``records``. The input
    is scanned twice, so materialize it first with only the required columns.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    targets = first_per_key(records.where(~is_revisit), ["record_id"], columns).select(
        F.col("record_id").alias("target"), F.struct(*columns).alias("revisited")
    )
    # Non-revisit records use their own id as the join key, since null keys would all go to one task.
    join_key = F.when(is_revisit, F.col("refers_to_id")).otherwise(F.col("record_id"))
    rows = nest_row(records, target=join_key, is_revisit=is_revisit)
    rows = skew_join(rows, targets, ["target"], "left", where=F.col("is_revisit"))
    return unnest_row(rows, revisited=F.col("revisited"))


def _reassemble_segments(segments: DataFrame, max_bytes: int) -> DataFrame:
    """Reassemble each record, once per copy of its first segment, or once if that is missing."""

    def assemble_record(record: dict) -> dict:
        return _decode_http_record(
            {**record, "payload": b"".join(record["blocks"] or ()), "blocks": None}
        )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        return _to_record_batches(map(assemble_record, rows), _RECORD_FIELDS)

    payload_metadata = {
        "size": F.octet_length("payload"),
        "hash": F.xxhash64("payload"),
    }
    segments = materialize(segments.withColumns(payload_metadata))
    origins = materialize(_validate_segments(segments, max_bytes))
    valid_segments = skew_join(
        segments, origins.where(F.isnotnull("defect")), ["origin"], "left_anti"
    )
    sorted_payloads = F.sort_array(F.collect_set(F.struct("number", "payload")))[
        "payload"
    ]
    blocks = valid_segments.groupBy("origin").agg(sorted_payloads.alias("blocks"))

    first_segments = segments.where(F.col("number") == 1).select(
        "origin", "path", "page_id", *_TEXT_HEADERS
    )
    records = two_sided_skew_left_join(origins, first_segments, ["origin"]).withColumns(
        {"path": F.coalesce("path", "any_path"), "record_id": F.col("origin")}
    )
    records = skew_join(records, blocks, ["origin"], "left").drop("origin", "any_path")
    return records.mapInArrow(
        assemble_partition, from_arrow_schema(pa.schema(_RECORD_FIELDS))
    )


def _validate_segments(segments: DataFrame, max_bytes: int) -> DataFrame:
    """Return each ``origin`` with its ``defect`` (null if valid), without shuffling payloads."""
    segment_stats = segments.groupBy("origin", "number").agg(
        (F.min("hash") != F.max("hash")).alias("conflicts"),
        F.max("size").alias("size"),
        F.min("total").alias("least_total"),
        F.max("total").alias("most_total"),
        F.min("path").alias("path"),
    )
    length = F.sum("size")
    min_total = F.min("least_total")
    max_total = F.max("most_total")
    has_gap = (F.min("number") != 1) | (F.max("number") != F.count("*"))
    defect = first_matching_label(
        {
            "segments conflict": F.bool_or("conflicts"),
            "a segment is missing": has_gap | max_total.isNull(),
            "the total length is wrong": (min_total != length) | (max_total != length),
            "the record is too large": length > max_bytes,
        }
    )
    return segment_stats.groupBy("origin").agg(
        defect.alias("defect"), F.min("path").alias("any_path")
    )


def _read_raw_records(path: str) -> Iterator[dict]:
    """Yield a file's records with the raw block as ``payload``. Only segments have ``origin``."""
    with io.BufferedReader(open_stream(path), 1 << 20) as raw_stream:
        stream = (
            gzip.open(raw_stream)
            if raw_stream.peek(2).startswith(_GZIP_MAGIC)
            else raw_stream
        )
        # Other read errors may be transient, so let them propagate for Spark to retry the task.
        try:
            for headers, block in read_records(stream):
                yield {"path": path, "payload": block, **_parse_header_fields(headers)}
        except WarcFormatError as error:
            yield {"path": path, "defect": str(error)}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"path": path, "defect": "the compression is broken"}


def _parse_header_fields(headers: dict[str, str]) -> dict:
    fields = {name: headers.get(header) for name, header in _TEXT_HEADERS.items()}
    fields["page_id"] = parse_int64(headers.get(PAGE_ID_HEADER.lower()))
    is_continuation = fields["record_type"] == "continuation"
    if not is_continuation and "warc-segment-number" not in headers:
        return fields
    segment_key = {
        "origin": (
            headers.get("warc-segment-origin-id")
            if is_continuation
            else fields["record_id"]
        ),
        "number": parse_int64(headers.get("warc-segment-number")),
    }
    if None in segment_key.values():
        return {**fields, "defect": "a segment has no origin or number"}
    total_length = parse_int64(headers.get("warc-segment-total-length"))
    return {**({} if is_continuation else fields), **segment_key, "total": total_length}


def _decode_http_record(record: dict) -> dict:
    if record.get("defect") or record["record_type"] == "revisit":
        return {**record, "payload": None}
    if not (record["content_type"] or "").lower().startswith("application/http"):
        return record
    try:
        return {**record, "payload": extract_http_payload(record["payload"])}
    except WarcFormatError as error:
        return {**record, "payload": None, "defect": str(error)}


def _to_record_batches(
    rows: Iterable[dict], fields: dict[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += 1000 + len(row["payload"] or b"")
        if pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, pa.schema(fields))
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, pa.schema(fields))
