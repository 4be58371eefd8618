"""Read-only, memory-mapped lookup tables from 64-bit hashes to rows of counts.

Each shard is one Arrow file. Hashes are bucketed by their upper 32 bits, for which only a directory
of bucket offsets is stored, and sorted within each bucket by their lower 32 bits. There are few
distinct rows of counts and most hashes share the same one, so rows are dictionary-encoded. A bitmap
flags the hashes that do not have the most common row, and only those store a dictionary code. An
entry takes about five bytes.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa

from wellspark.llm.arrays import hash_rows, lengths_to_offsets, find_run_starts
from wellspark.llm.blocks import Shards
from wellspark.llm.storage import memory_map_file, new_file

# Also the approximate number of false positives per four billion lookups of missing hashes.
HASHES_PER_BUCKET = 12
# Operating systems limit memory mappings per process, commonly to 65,530.
MAX_OPEN_SHARDS = 8192


def get_shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/{shard_id}.arrow"


def write_shard(
    path: str,
    shards: Shards,
    hashes: np.ndarray,
    columns: list[np.ndarray],
    bucket_hashes: int = HASHES_PER_BUCKET,
) -> None:
    """Write one shard's distinct hashes and their values in ``columns`` to an Arrow file."""
    num_buckets = len(hashes) // bucket_hashes + 1
    bucket_idx = _get_bucket_index(hashes, shards, num_buckets)
    order = np.argsort(bucket_idx.view(np.uint64) << 32 | hashes & 0xFFFFFFFF)
    codes = pa.array(hash_rows(columns)[order]).dictionary_encode().indices.to_numpy()
    code_counts = np.bincount(codes)
    row_idx_by_code = np.zeros_like(code_counts)
    row_idx_by_code[codes] = order
    needs_code = codes != code_counts.argmax()
    flags = np.packbits(
        np.pad(needs_code, (0, -len(codes) % 64)), bitorder="little"
    ).view("<u8")
    arrays = {
        "directory": lengths_to_offsets(
            np.bincount(bucket_idx, minlength=num_buckets)
        ).astype(np.uint32),
        "hashes": hashes[order].astype(np.uint32),
        "flags": flags,
        "flags_before": lengths_to_offsets(np.bitwise_count(flags)).astype(np.uint32),
        "codes": codes[needs_code].astype(np.min_scalar_type(len(code_counts) - 1)),
        "rows": np.stack([column[row_idx_by_code] for column in columns], axis=1)
        .astype(np.int64)
        .ravel(),
        "uses": code_counts,
    }
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(list_arrays)
    with new_file(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


class MappedShard:
    """A memory-mapped shard. ``rows`` holds its distinct rows and ``uses`` their hash counts."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(memory_map_file(path)).get_batch(0)
        (
            self.directory,
            self.hashes,
            self.flags,
            self.flags_before,
            self.codes,
            flat_rows,
            self.uses,
        ) = (column.values.to_numpy() for column in batch.columns)
        self.rows = flat_rows.reshape(len(self.uses), -1)

    def find(self, hashes: np.ndarray, shards: Shards) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the input hashes found in this shard, and their rows."""
        bucket_idx = _get_bucket_index(hashes, shards, len(self.directory) - 1)
        pos = self.directory[bucket_idx].astype(np.int64)
        end = self.directory[bucket_idx + 1]
        search_keys = hashes.astype(np.uint32)
        for power in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + ((1 << power) - 1)
            pos += (
                (probe < end) & (self.hashes.take(probe, mode="clip") < search_keys)
            ) * (1 << power)
        match_idx = np.flatnonzero(
            (pos < end) & (self.hashes.take(pos, mode="clip") == search_keys)
        )
        return match_idx, self.rows.take(self._codes_at(pos[match_idx]), axis=0)

    def _codes_at(self, positions: np.ndarray) -> np.ndarray:
        flags = self.flags[positions >> 6]
        bit_mask = np.uint64(1) << (positions & 63).view(np.uint64)
        coded_idx = np.flatnonzero(flags & bit_mask)
        rank_in_word = np.bitwise_count(flags[coded_idx] & (bit_mask[coded_idx] - 1))
        codes = np.full(len(positions), self.uses.argmax())
        codes[coded_idx] = self.codes[
            self.flags_before[positions[coded_idx] >> 6] + rank_in_word
        ]
        return codes


class ShardedTableReader:
    """Reads the shards in a folder, lazily memory-mapping each one on first lookup."""

    def __init__(
        self,
        folder: str,
        shards: Shards,
        empty_shards: Collection[int],
        num_columns: int,
    ):
        self.folder = folder
        self.shards = shards
        self.empty = set(empty_shards)
        self.width = num_columns
        self._open: dict[int, MappedShard] = {}

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per distinct hash (zeros if missing) and each input hash's row index."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        rows = np.zeros((len(unique_hashes), self.width), np.int64)
        shard_ids = self.shards.of(unique_hashes)
        starts = find_run_starts(shard_ids).tolist()
        for start, end in zip(starts, [*starts[1:], len(unique_hashes)]):
            if (shard_id := int(shard_ids[start])) not in self.empty:
                match_idx, values = self._shard(shard_id).find(
                    unique_hashes[start:end], self.shards
                )
                rows[start + match_idx] = values
        return rows, inverse

    def _shard(self, shard_id: int) -> MappedShard:
        if shard_id not in self._open:
            if len(self._open) >= MAX_OPEN_SHARDS:
                self._open.popitem()
            self._open[shard_id] = MappedShard(get_shard_path(self.folder, shard_id))
        return self._open[shard_id]


def _get_bucket_index(
    hashes: np.ndarray, shards: Shards, num_buckets: int
) -> np.ndarray:
    """Map each hash to a bucket by splitting its shard's hash range evenly."""
    offset_in_shard = (hashes >> 32) * shards.count & 0xFFFFFFFF
    return (offset_in_shard * num_buckets >> 32).view(np.int64)
