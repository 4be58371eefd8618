"""Two equivalent strategies for looking up hashes in stored tables.

Tables that fit in one machine's page cache are memory-mapped by every worker, with no shuffle. For
larger tables that would mean a storage read per word, so the hashes are shuffled by shard instead,
and each task maps only the few shards covering its hash range.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from wellspark.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from wellspark.llm.blocks import Records, Shards
from wellspark.llm.hash_arrays import ShardedTableReader
from wellspark.llm.occurrences import Content, query_shards
from wellspark.llm.storage import is_local_path
from wellspark.sources.files import Folder

MAX_MMAP_BYTES = 16 << 30

# The rows for the distinct hashes, and each requested hash's index into those rows.
LookupResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class StoredTable:
    """A folder of hash arrays with ``width`` counts per row. The folder name must be unique."""

    folder: str
    width: int
    shard_count: int
    empty_shards: list[int]
    n_bytes: int

    @classmethod
    def describe(cls, folder: Folder, width: int, shards: Shards) -> "StoredTable":
        written_shards = {
            int(name.partition(".")[0]) for name in folder.names("*.arrow")
        }
        empty_shards = sorted(set(range(shards.count)) - written_shards)
        return cls(folder.path, width, shards.count, empty_shards, folder.size())

    def open(self, shared: bool = False) -> ShardedTableReader:
        """Open the table inside a task. Set ``shared`` if it was distributed to all workers."""
        use_local_copy = shared and not is_local_path(self.folder)
        folder = (
            SparkFiles.get(self.folder.rpartition("/")[2])
            if use_local_copy
            else self.folder
        )
        return ShardedTableReader(
            folder, Shards(self.shard_count), self.empty_shards, self.width
        )


def distribute_if_small(
    spark: SparkSession, tables: Sequence[StoredTable], max_bytes: int
) -> bool:
    """Distribute the tables to all workers if they fit in ``max_bytes``; return whether they fit.

    HDFS and object store files cannot be memory-mapped, so Spark copies them to each executor once.
    """
    if sum(table.n_bytes for table in tables) > max_bytes:
        return False
    for table in tables:
        if table.n_bytes and not is_local_path(table.folder):
            spark.sparkContext.addFile(table.folder, recursive=True)
    return True


def look_up_by_shuffle(
    df: DataFrame,
    partition_hash: Column,
    shards: Shards,
    tables: Sequence[StoredTable],
    parse_chunk: Callable[[pa.Table], tuple[list[np.ndarray], Content]],
    process_chunk: Callable[[pa.Table, list[LookupResult], Content], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_chunk`` to each chunk of rows and its lookup results.

    ``parse_chunk`` returns the hashes to look up per table, plus any data ``process_chunk`` needs.
    """

    def build_requests(chunk: pa.Table) -> Records:
        unique_hashes = [
            np.unique(hashes, return_counts=True)[0] for hashes in parse_chunk(chunk)[0]
        ]
        hashes = np.concatenate(unique_hashes)
        table_indices = lengths_to_segment_ids([len(keys) for keys in unique_hashes])
        return {"shard": shards.of(hashes), "table": table_indices, "hash": hashes}

    def handle_requests(requests: Records) -> np.ndarray:
        responses = np.zeros(
            (len(requests["hash"]), max(table.width for table in tables)), np.int64
        )
        for table_idx, table in enumerate(tables):
            table_mask = requests["table"] == table_idx
            values, row_idx = table.open().look_up(requests["hash"][table_mask])
            responses[table_mask, : table.width] = values[row_idx]
        return responses

    def process_responses(
        chunk: pa.Table, positions: np.ndarray, responses: np.ndarray
    ) -> pa.Table:
        hashes_by_table, content = parse_chunk(chunk)
        unique_hashes, inverse_indices = zip(
            *(np.unique(hashes, return_inverse=True) for hashes in hashes_by_table)
        )
        offsets = lengths_to_offsets([len(keys) for keys in unique_hashes])
        values = np.zeros((offsets[-1], max(table.width for table in tables)), np.int64)
        values[positions] = responses
        table_results = zip(np.split(values, offsets[1:-1]), tables, inverse_indices)
        return process_chunk(
            chunk,
            [
                (rows[:, : table.width], row_idx)
                for rows, table, row_idx in table_results
            ],
            content,
        )

    return query_shards(
        df,
        partition_hash,
        shards,
        build_requests,
        handle_requests,
        process_responses,
        schema,
    )
