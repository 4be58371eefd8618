"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained with Spark.

The model is stored as a folder of sorted hash arrays. Texts are split on whitespace, ASCII letters
are lowercased, and each text gets one end token. Use ``perplexity.with_scores`` to score a table.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.arrays import extend_hash
from wellspark.llm.blocks import Shards
from wellspark.llm.hash_arrays import MappedShard, get_shard_path
from wellspark.llm.lookups import (
    MAX_MMAP_BYTES,
    LookupResult,
    StoredTable,
    distribute_if_small,
)
from wellspark.llm.ngram_counts import (
    COUNT_COLUMNS,
    count_highest_order_ngrams,
    write_ngrams,
    write_vocabulary,
)
from wellspark.llm.storage import require_empty_folder, working_space
from wellspark.llm.texts import text_or_empty, estimate_total_bytes
from wellspark.sources.files import Folder

ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class TableStats:
    """A table's number of entries, total count, and number of entries with counts 1, 2, 3 and 4."""

    entries: int = 0
    total: int = 0
    with_count: Sequence[int] = (0, 0, 0, 0)

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        n = self.with_count
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            estimated = [c - (c + 1) * y * n[c] / n[c - 1] for c in (1, 2, 3)]
            if min(estimated) > 0:
                return np.array([0, *estimated])
        return np.array([0, *FALLBACK_DISCOUNTS])

    def as_context(self) -> np.ndarray:
        """Return the entry for the empty context. Only meaningful for the unigram table."""
        n1, n2 = self.with_count[:2]
        return np.array([[0, self.total, n1, n2, self.entries - n1 - n2]])


@dataclass(frozen=True)
class KneserNeyModel:
    """The model's tables and their statistics, ordered as vocabulary, unigrams, bigrams, etc."""

    tables: list[StoredTable]
    totals: list[TableStats]

    @property
    def order(self) -> int:
        return len(self.tables) - 1

    @property
    def train_tokens(self) -> int:
        return self.totals[0].total

    @property
    def choices(self) -> int:
        """The vocabulary size, including the unknown token."""
        return self.totals[0].entries + 1

    def gram_hashes(self, token_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each order, the hashes of the n-grams ending at each token."""
        hashes = np.zeros(len(token_ids), np.uint64)
        for _ in range(self.order):
            hashes = extend_hash(np.roll(hashes, 1), token_ids)
            yield hashes

    def probabilities(
        self, ngram_lookups: Iterable[LookupResult], positions: np.ndarray
    ) -> np.ndarray:
        """Return the token probability at each position, interpolated from the lowest order up.

        ``ngram_lookups`` holds the lookup results for ``gram_hashes``. A token's context is the
        (n-1)-gram ending at the previous position.
        """
        probabilities = np.full(len(positions), 1 / self.choices)
        contexts = self.totals[1].as_context()
        context_idx = np.zeros(len(positions), np.int64)
        for (rows, row_idx), stats in zip(ngram_lookups, self.totals[1:]):
            discounts = stats.discounts()
            discounted_counts = (rows[:, 0] - discounts[np.minimum(rows[:, 0], 3)])[
                row_idx[positions]
            ]
            total = contexts[:, 1][context_idx]
            backoff_mass = (contexts[:, 2:] @ discounts[1:])[context_idx]
            np.divide(
                discounted_counts + backoff_mass * probabilities,
                total,
                out=probabilities,
                where=total > 0,
            )
            contexts = rows
            context_idx = row_idx[positions - 1]
        return probabilities


def train_model(
    docs: DataFrame, path: str, order: int = ORDER, max_mmap_bytes: int = MAX_MMAP_BYTES
) -> KneserNeyModel:
    """Train on ``text`` and save to ``path``, a new or empty folder shared by all executors.

    A null or empty text contributes only its end token, and rows are not deduplicated. Empty input
    produces a model that treats every token as the unknown token, with probability 1.

    Args:
        max_mmap_bytes: Maximum bytes each worker may memory-map. Affects the plan, not the model.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    folder = require_empty_folder(spark, path)
    shards = Shards.for_text(spark, estimate_total_bytes(docs))
    table_names = ["vocabulary", *(f"{n}-grams" for n in range(1, order + 1))]
    vocab_folder, *ngram_folders = (
        Folder(spark, folder / f"{name}-{uuid.uuid4().hex}") for name in table_names
    )
    with working_space(spark):
        write_vocabulary(texts, vocab_folder.path, shards)
        tables = [StoredTable.describe(vocab_folder, 2, shards)]
        is_shared = distribute_if_small(spark, tables, max_mmap_bytes)
        ngram_blocks = count_highest_order_ngrams(
            texts, order, shards, tables[0], is_shared
        )
        write_ngrams(
            ngram_blocks, [subfolder.path for subfolder in ngram_folders], shards
        )
    tables += (
        StoredTable.describe(subfolder, len(COUNT_COLUMNS), shards)
        for subfolder in ngram_folders[:-1]
    )
    tables.append(StoredTable.describe(ngram_folders[-1], 1, shards))
    model = KneserNeyModel(tables, _compute_table_stats(spark, tables))
    folder.write_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def load_model(spark: SparkSession, path: str) -> KneserNeyModel:
    """Load a model trained by this or an earlier application, even if its folder has moved."""
    folder = Folder(spark, path).qualified()
    metadata = json.loads(folder.read_text(_METADATA_FILE))
    tables = [
        StoredTable(**table | {"folder": folder / table["folder"].rpartition("/")[2]})
        for table in metadata["tables"]
    ]
    return KneserNeyModel(tables, [TableStats(**stats) for stats in metadata["totals"]])


def _compute_table_stats(
    spark: SparkSession, tables: list[StoredTable]
) -> list[TableStats]:
    """Compute each table's statistics from the small set of distinct rows stored in each shard."""

    def read_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_idx, table in enumerate(tables):
                for shard_id in set(batch["id"].to_pylist()) - set(table.empty_shards):
                    shard = MappedShard(get_shard_path(table.folder, shard_id))
                    columns = [
                        np.full(len(shard.uses), table_idx),
                        shard.rows[:, 0],
                        shard.uses,
                    ]
                    yield pa.record_batch(columns, names=["place", "count", "uses"])

    count, num_entries = F.col("count"), F.col("uses")
    counts_df = spark.range(tables[0].shard_count).mapInArrow(
        read_shard_counts, "place long, count long, uses long"
    )
    counts_of_counts = (
        F.sum(F.when(count == c, num_entries).otherwise(0)) for c in (1, 2, 3, 4)
    )
    stats_df = (
        counts_df.filter(count > 0)
        .groupBy("place")
        .agg(F.sum(num_entries), F.sum(count * num_entries), *counts_of_counts)
    )
    stats_by_table = {
        row[0]: TableStats(row[1], row[2], row[3:]) for row in stats_df.collect()
    }
    return [
        stats_by_table.get(table_idx, TableStats()) for table_idx in range(len(tables))
    ]
