"""Pack per-word records into blocks so that each takes only a few bytes to shuffle.

Shuffling a Spark row costs about 30 bytes and a microsecond, several times the cost of the word it
would represent. Instead, each task packs all its records for a shard into a small Parquet block in
a single row, and Spark groups those rows by shard.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, SparkSession

from wellspark.llm.arrays import find_run_starts

Records = dict[str, np.ndarray]

BLOCK_SCHEMA = "shard long, block binary"
# Bytes of source text per shard. A task holds one shard's rows in memory at a time.
SHARD_BYTES = 8 << 20
FAN_OUT = 512


@dataclass(frozen=True)
class Shards:
    """Partitions records into a fixed number of bounded-size shards.

    With very many shards, a task has too few records per shard to offset the block overhead.
    Records are then shuffled in several hops, with at most ``fan_out`` blocks per task in each hop.
    """

    count: int
    fan_out: int = FAN_OUT

    @classmethod
    def for_text(cls, spark: SparkSession, size: int) -> "Shards":
        """Choose a shard count for ``size`` bytes of text, raising it if tasks would be idle."""
        min_shards = size / SHARD_BYTES
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            max(
                1, math.ceil(min_shards), min(num_partitions, math.ceil(8 * min_shards))
            ),
            FAN_OUT,
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a shard by its upper 32 bits, preserving hash order."""
        return ((hashes >> 32) * self.count) >> 32

    def pack(self, source_id: int, records: Records, hop: int = 0) -> pa.Table:
        """Pack records into block rows, routed by the destination in their ``shard`` column.

        ``source_id`` identifies the source group or partition. It alone determines the route to
        each destination, so a retried task routes every record exactly as the failed attempt did.
        """
        span = self._spans()[hop]
        targets = records["shard"] // span
        # The targets span fewer than 2 ** 16 values, so casting to uint16 enables radix sort.
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        columns = {name: values[order] for name, values in records.items()}
        if span == 1:
            del columns["shard"]
        targets = targets[order].astype(np.int64)
        starts = find_run_starts(targets)
        blocks = _encode_blocks(columns, starts) if len(order) else []
        shuffle_keys = targets[starts] * span + source_id % span
        return pa.table({"shard": shuffle_keys, "block": pa.array(blocks, pa.binary())})

    def group(self, blocks: DataFrame) -> GroupedData:
        """Group block rows by shard for use with ``applyInArrow`` and ``unpack_blocks``."""
        for hop in range(1, len(self._spans())):
            blocks = self._pass_on(blocks, hop)
        return blocks.groupBy("shard")

    def _pass_on(self, blocks: DataFrame, hop: int) -> DataFrame:
        def repack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return self.pack(key[0].as_py(), unpack_blocks(group), hop)

        return blocks.groupBy("shard").applyInArrow(repack, BLOCK_SCHEMA)

    def _spans(self) -> list[int]:
        """Return the number of consecutive shards that share a block at each hop."""
        num_hops = max(1, math.ceil(math.log(self.count, self.fan_out)))
        base = math.ceil(self.count ** (1 / num_hops))
        return [base**power for power in reversed(range(num_hops))]


def unpack_blocks(blocks: pa.Table) -> Records:
    """Decode one or more block rows and concatenate their records."""
    files = (
        pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks["block"]
    )
    tables = [file.read(use_threads=False) for file in files]
    records = pa.concat_tables(tables, promote_options="permissive")
    return {name: records[name].to_numpy() for name in records.column_names}


def _encode_blocks(columns: Records, starts: np.ndarray) -> Iterable[bytes]:
    table = pa.table(columns)
    encodings = {
        name: _choose_encoding(values, starts) for name, values in columns.items()
    }
    for start, end in zip(starts, [*starts[1:], len(table)]):
        sink = pa.BufferOutputStream()
        pq.write_table(
            table[start:end],
            sink,
            compression="zstd",
            column_encoding=encodings,
            use_dictionary=False,
            write_statistics=False,
            store_schema=False,
        )
        yield sink.getvalue().to_pybytes()


def _choose_encoding(values: np.ndarray, starts: np.ndarray) -> str:
    is_mostly_sorted = np.count_nonzero(values[1:] < values[:-1]) < len(starts)
    return "DELTA_BINARY_PACKED" if is_mostly_sorted else "BYTE_STREAM_SPLIT"
