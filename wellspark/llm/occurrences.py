"""Shuffle-based lookups of corpus-wide occurrences for each text.

Texts are grouped into chunks. Each chunk sends its distinct windows to their shards, each shard
responds for the windows it also received from other chunks, and the responses are joined back to
the chunk. Even a window that appears in a third of all texts costs only one record per chunk.
"""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.blocks import BLOCK_SCHEMA, Records, Shards, unpack_blocks

Content = TypeVar("Content")


def query_shards(
    df: DataFrame,
    partition_hash: Column,
    shards: Shards,
    build_requests: Callable[[pa.Table], Records],
    handle_requests: Callable[[Records], np.ndarray],
    process_responses: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Run one request-response round between chunks of rows and shards.

    Args:
        partition_hash: A row hash that determines the row's chunk.
        build_requests: Returns a chunk's requests, each with its ``shard``. Their order must not
            depend on the order of the chunk's rows.
        handle_requests: Returns a numeric row per request to a shard. All-zero rows are dropped.
        process_responses: Builds a chunk's output from the positions of its answered requests and
            their responses.
    """

    def send_requests(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        chunk_id = key[0].as_py()
        requests = build_requests(chunk)
        positions = np.arange(len(requests["shard"]), dtype=np.uint32)
        return shards.pack(
            chunk_id,
            {
                **requests,
                "chunk": np.full_like(positions, chunk_id),
                "place": positions,
            },
        )

    def send_responses(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        requests = unpack_blocks(blocks)
        responses = handle_requests(requests)
        nonzero_idx = np.flatnonzero(responses.any(axis=1))
        records = {"shard": requests["chunk"], "place": requests["place"]}
        records |= {f"answer{i}": column for i, column in enumerate(responses.T)}
        return shards.pack(
            key[0].as_py(),
            {name: values[nonzero_idx] for name, values in records.items()},
        )

    def receive_responses(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        positions, *columns = (
            unpack_blocks(blocks).values()
            if len(blocks)
            else np.zeros((2, 0), np.uint32)
        )
        return process_responses(chunk, positions, np.stack(columns, axis=1))

    chunks = df.withColumn(
        "chunk", F.pmod(partition_hash, F.lit(shards.count))
    ).groupBy("chunk")
    requests_df = chunks.applyInArrow(send_requests, BLOCK_SCHEMA)
    responses_df = shards.group(requests_df).applyInArrow(send_responses, BLOCK_SCHEMA)
    return chunks.cogroup(shards.group(responses_df)).applyInArrow(
        receive_responses, schema
    )


def with_corpus_counts(
    df: DataFrame,
    partition_hash: Column,
    shards: Shards,
    parse_chunk: Callable[[pa.Table], Content],
    process_chunk: Callable[[pa.Table, Content, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_chunk`` to each chunk, its parsed content and its corpus-wide counts.

    ``parse_chunk`` returns an object with ``hashes``, each of which gets a count. Hashes are
    truncated to 32 bits within a shard, so collisions inflate about one count in 4,000. Counts are
    never too low and are consistent across chunks, which is sufficient for filtering and sorting.
    """

    def to_count_keys(hashes: np.ndarray) -> np.ndarray:
        return shards.of(hashes) << 32 | hashes & 0xFFFFFFFF

    def build_requests(chunk: pa.Table) -> Records:
        unique_keys, counts = np.unique(
            to_count_keys(parse_chunk(chunk).hashes), return_counts=True
        )
        payload = {
            "hash": unique_keys.astype(np.uint32),
            "count": counts.astype(np.uint32),
        }
        return {"shard": unique_keys >> 32, **payload}

    def count_in_other_chunks(requests: Records) -> np.ndarray:
        _, inverse_idx = np.unique(requests["hash"], return_inverse=True)
        totals = np.bincount(inverse_idx, requests["count"]).astype(np.int64)
        return (totals[inverse_idx] - requests["count"])[:, None]

    def merge_counts(
        chunk: pa.Table, positions: np.ndarray, other_chunk_counts: np.ndarray
    ) -> pa.Table:
        content = parse_chunk(chunk)
        _, inverse_idx, counts = np.unique(
            to_count_keys(content.hashes), return_inverse=True, return_counts=True
        )
        counts[positions] += other_chunk_counts[:, 0]
        return process_chunk(chunk, content, counts[inverse_idx])

    return query_shards(
        df,
        partition_hash,
        shards,
        build_requests,
        count_in_other_chunks,
        merge_counts,
        schema,
    )
