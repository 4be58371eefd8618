"""Read and write a corpus as flat token id files that can be memory-mapped for training.

The output folder is sharded by contiguous ``doc_id`` ranges. Each shard consists of three
headerless little-endian files:

- ``shard-N.tokens``: token ids as uint16, or uint32 for a larger vocabulary.
- ``shard-N.offsets``: each document's start offset, followed by the final end offset, as uint64.
- ``shard-N.doc_ids``: document ids as int64. Documents with a null id sort last and have no entry.

The ``manifest`` Parquet table is written last. It records each shard's dtype, its document and
token counts, and the cumulative counts of all preceding shards.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspark.llm.arrays import portions
from wellspark.llm.storage import (
    require_empty_folder,
    memory_map_file,
    new_file,
    working_space,
)
from wellspark.llm.texts import (
    SLICE_BYTES,
    select_id_and_text,
    rebatch_by_size,
    estimate_total_bytes,
)
from wellspark.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder, read_tokenizer_json
from wellspark.sources.files import Folder
from wellspark.sources.scratch import materialize

SHARD_TEXT_BYTES = 256 << 20
_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the token ids in ``doc_id`` order.

    Null or empty text is written as just the EOS token. Rows with duplicate ids are all written, in
    an order determined only by their text. Empty input produces an empty manifest. ``path`` must be
    a new or empty folder shared by all executors.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, path).path
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    id_type = (
        "<u2" if max(Encoder(tokenizer_json).largest_id(), eos_id) < 1 << 16 else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = rebatch_by_size(batches, ENCODE_BATCH_BYTES)
        if (first := next(tables, None)) is not None:
            shard_id = TaskContext.get().partitionId()
            prefix = _shard_path_prefix(folder, shard_id)
            counts = _write_shard(
                prefix, chain([first], tables), Encoder(tokenizer_json), eos_id, id_type
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "id_type": id_type, **counts}]
            )

    total_bytes = estimate_total_bytes(docs)
    cores = spark.sparkContext.defaultParallelism
    n_shards = max(
        1,
        math.ceil(total_bytes / shard_text_bytes),
        min(2 * cores, total_bytes // SLICE_BYTES),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_docs = select_id_and_text(docs).repartitionByRange(n_shards, *sort_keys)
    shards = partitioned_docs.sortWithinPartitions(*sort_keys, "text").mapInArrow(
        write_partition, "shard long, id_type string, n_docs long, n_tokens long"
    )
    cumulative_window = Window.orderBy("shard")
    base_offsets = {
        "doc_base": F.sum("n_docs").over(cumulative_window) - F.col("n_docs"),
        "token_base": F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens"),
    }
    with working_space(spark):
        materialize(shards).withColumns(base_offsets).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is binary, always encoded as
    little-endian uint32. Reading fails if a shard's file sizes do not match the manifest.
    """
    folder = Folder(spark, path).qualified().path

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenShard(folder, entry).batches()

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Memory-mapped files for one manifest entry. ``shard[i]`` returns document ``i``'s tokens."""

    def __init__(self, folder: str, entry: dict):
        prefix = _shard_path_prefix(folder, entry["shard"])
        self.token_base = entry["token_base"]
        self.tokens = np.frombuffer(
            memory_map_file(f"{prefix}.tokens"), entry["id_type"]
        )
        self.offsets = np.frombuffer(memory_map_file(f"{prefix}.offsets"), "<u8")
        self.doc_ids = np.frombuffer(memory_map_file(f"{prefix}.doc_ids"), "<i8")
        actual_counts = (len(self), len(self.tokens), *self.offsets[-1:])
        if actual_counts != (entry["n_docs"], entry["n_tokens"], entry["n_tokens"]):
            raise ValueError(
                f"the files of {prefix} do not have the sizes in the manifest"
            )

    def __len__(self) -> int:
        return len(self.offsets[1:])

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][doc_index] : self.offsets[1:][doc_index]]

    def batches(self) -> Iterator[pa.RecordBatch]:
        for doc_slice in portions(
            np.diff(self.offsets).astype(np.int64), _BATCH_TOKENS
        ):
            offsets = self.offsets[doc_slice.start : doc_slice.stop + 1].astype(
                np.int64
            )
            tokens_uint32 = self.tokens[offsets[0] : offsets[-1]].astype("<u4")
            byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens_uint32)]
            token_ids = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            doc_ids = pa.array(self.doc_ids[doc_slice])
            null_doc_ids = pa.nulls(len(token_ids) - len(doc_ids), pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays([doc_ids, null_doc_ids]),
                    "start": self.token_base + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": token_ids,
                }
            )


def _shard_path_prefix(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:07d}"


def _write_shard(
    prefix: str, tables: Iterator[pa.Table], encoder: Encoder, eos_id: int, id_type: str
) -> dict[str, int]:
    n_docs = n_tokens = 0
    with (
        new_file(f"{prefix}.tokens") as tokens_file,
        new_file(f"{prefix}.offsets") as offsets_file,
        new_file(f"{prefix}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for table in tables:
            token_ids, lengths = encoder.encode(table["text"])
            tokens_file.write(
                np.insert(token_ids.astype(id_type), np.cumsum(lengths), eos_id)
            )
            offsets_file.write((n_tokens + np.cumsum(lengths + 1)).astype("<u8"))
            doc_ids_file.write(table["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(table), n_tokens + len(token_ids) + len(
                table
            )
    return {"n_docs": n_docs, "n_tokens": n_tokens}
