"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. A sample of queries
is first searched by brute force, and the number of leaves visited per query is increased until the
sample reaches the target recall. All queries are then routed to their leaves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
)
from wellspark.llm.inner_products import as_matrix, top_k_inner_products
from wellspark.llm.kmeans_tree import KMeansTree
from wellspark.llm.storage import working_space
from wellspark.operators.ranking import top_n_per_key
from wellspark.sources.scratch import materialize

MIN_SAMPLES_PER_LEAF = 8
_ROUTING_BATCH_SIZE = 512
_CANDIDATES_SCHEMA = "query_id long, lot long, vec_id long, leaf int, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double, leaf_visits int, calibrated_recall double"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a nearest neighbour search.

    Attributes:
        k: Number of neighbours per query.
        recall: Target fraction of true neighbours that the calibration queries must find.
        sample_rows: Maximum number of vectors used to fit the tree. Also bounds the tree's size.
        calibration_queries: Maximum number of queries searched by brute force.
        branching: Maximum number of children per node.
        leaf_rows: Target leaf size. Leaves are larger where the sample is too sparse.
        block_rows: Approximate queries per task at a time, with up to twice as many vectors.
    """

    k: int = 20
    recall: float = 0.95
    sample_rows: int = 32_768
    calibration_queries: int = 400
    branching: int = 16
    leaf_rows: int = 96
    block_rows: int = 4096

    def __post_init__(self):
        if self.k < 1 or not 0 < self.recall <= 1 or self.branching < 2:
            raise ValueError(
                "need k >= 1, a recall above 0 and up to 1, and branching >= 2"
            )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. A row is ignored if its ID is null, or if its
    vector is null, zero, or contains a null or non-finite value. Shorter vectors are zero-padded.
    A query never matches its own ID, and returns all other rows if there are fewer than ``k``.
    Duplicate vectors are returned separately; duplicate queries are deduplicated.

    Returns:
        ``query_id``, ``rank`` (1-based, ties broken by smaller ID), ``vec_id``, the exact
        ``score``, and the calibration results ``leaf_visits`` and ``calibrated_recall``.
    """
    spark = vectors.sparkSession
    with working_space(spark) as persist_result:
        vectors, queries = materialize(_filter_valid_vectors(vectors)), materialize(
            _filter_valid_vectors(queries).distinct()
        )
        query_count = queries.count()
        if not query_count or vectors.isEmpty():
            return spark.createDataFrame([], _RESULT_SCHEMA)
        router, index = _build_index(vectors, config)
        sample_queries = _sample_rows(queries, query_count, config.calibration_queries)
        leaf_visits, recall = _calibrate(router, index, sample_queries, config)
        neighbours = _search_index(
            router, index, materialize(router.route(queries, leaf_visits)), config
        )
        calibration_cols = {
            "leaf_visits": F.lit(leaf_visits),
            "calibrated_recall": F.lit(recall),
        }
        return persist_result(
            neighbours.select("query_id", "rank", "vec_id", "score").withColumns(
                calibration_cols
            )
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def add_square(acc, x):
        return acc + x.cast("double") * x.cast("double")

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), add_square))
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    df = df.select(vec_id, "embedding", norm.alias("norm"))
    is_valid = (
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )
    return df.filter(is_valid).withColumn("lot", F.xxhash64("vec_id", "embedding"))


def _sample_rows(df: DataFrame, approx_count: int, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` distinct rows from about ``approx_count``, regardless of order."""
    sample_key = F.pmod("lot", F.lit(1 << 53))
    candidates = df.filter(
        sample_key <= (1 << 53) * min(1.0, (1.1 * max_rows + 50) / approx_count)
    )
    return candidates.distinct().orderBy(sample_key).limit(max_rows).toArrow()


@dataclass(frozen=True)
class _QueryRouter:
    """Routes each query to leaves, adding more until they cover at least ``least_rows`` vectors."""

    tree: KMeansTree
    leaf_sizes: np.ndarray
    width: int
    least_rows: int
    block_rows: int

    def shard_of_leaves(self) -> np.ndarray:
        """Return each leaf's shard ID. Adjacent leaves share a shard, which gets a query once."""
        return lengths_to_offsets(self.leaf_sizes)[:-1] // self.block_rows

    def best_bins(self, queries: pa.Table) -> Iterator[Iterator[int]]:
        matrix = (
            as_matrix(queries["embedding"], self.width)
            / queries["norm"].to_numpy()[:, None]
        )
        return map(self.tree.best_bins, np.pad(matrix, ((0, 0), (0, 1))))

    def route(self, queries: DataFrame, leaf_visits: int) -> DataFrame:
        """Return one row per query and shard, with the ``leaves`` to search in that shard."""
        leaf_to_shard = self.shard_of_leaves()
        leaf_sizes = self.leaf_sizes.tolist()

        def select_leaves(ranked_leaves: Iterator[int]) -> list[int]:
            leaves, row_count = [], 0
            for leaf in ranked_leaves:
                leaves.append(leaf)
                row_count += leaf_sizes[leaf]
                if len(leaves) >= leaf_visits and row_count >= self.least_rows:
                    break
            return sorted(leaves)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    sub_batch = batch.slice(start, _ROUTING_BATCH_SIZE)
                    leaves_per_query = [
                        select_leaves(ranked_leaves)
                        for ranked_leaves in self.best_bins(sub_batch)
                    ]
                    query_idx = lengths_to_segment_ids(
                        [len(leaf_ids) for leaf_ids in leaves_per_query]
                    )
                    leaves = np.concatenate(leaves_per_query)
                    group_starts = find_run_starts(
                        query_idx << 32 | leaf_to_shard[leaves]
                    )
                    grouped_leaves = pa.ListArray.from_arrays(
                        [*group_starts, len(leaves)], leaves
                    )
                    routed = sub_batch.select(["vec_id", "embedding", "lot"]).take(
                        query_idx[group_starts]
                    )
                    routed = routed.append_column(
                        "shard", pa.array(leaf_to_shard[leaves[group_starts]])
                    )
                    yield routed.append_column("leaves", grouped_leaves)

        query_schema = queries.select("vec_id", "embedding", "lot").schema.toDDL()
        return queries.mapInArrow(
            route_batches, f"{query_schema}, shard long, leaves array<long>"
        )


def _build_index(
    vectors: DataFrame, config: SearchConfig
) -> tuple[_QueryRouter, DataFrame]:
    """Fit the tree and materialize every vector with its ``leaf``.

    The tree uses an extra dimension that gives all vectors the same norm. Queries are zero in that
    dimension, so their nearest neighbours have the largest inner product (Bachrach et al., 2014).
    """
    stats_by_id = vectors.groupBy("vec_id").agg(
        F.count("*").alias("rows"),
        F.max(F.size("embedding")).alias("width"),
        F.max("norm").alias("norm"),
    )
    summary = stats_by_id.agg(
        F.count("*"), F.max("rows"), F.max("width"), F.max("norm")
    )
    id_count, max_rows_per_id, dim, max_norm = summary.first()

    def augment_embeddings(embeddings: pa.Array) -> np.ndarray:
        scaled = as_matrix(embeddings, dim) / max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    sample = augment_embeddings(
        _sample_rows(vectors, id_count, config.sample_rows)["embedding"]
    )
    samples_per_leaf = max(
        MIN_SAMPLES_PER_LEAF, config.leaf_rows * min(1, len(sample) / id_count)
    )
    tree = KMeansTree.fit(sample, samples_per_leaf, config.branching)

    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(augment_embeddings(embeddings)))

    leaf = F.arrow_udf(assign_leaves, "int")("embedding").alias("leaf")
    row_id = F.monotonically_increasing_id().alias("number")
    index = materialize(vectors.select("vec_id", "embedding", leaf, row_id))
    leaf_counts = index.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(len(tree.leaf_numbers), np.int64)
    leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return (
        _QueryRouter(
            tree, leaf_sizes, dim, config.k + max_rows_per_id, config.block_rows
        ),
        index,
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        candidates, ["query_id", "lot"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _calibrate(
    router: _QueryRouter,
    index: DataFrame,
    sample_queries: pa.Table,
    config: SearchConfig,
) -> tuple[int, float]:
    """Return the leaf visits needed for the target recall, and the recall reached on the sample."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            all_pairs = [(np.arange(len(sample_queries)), np.arange(len(batch)))]
            yield from top_k_inner_products(
                sample_queries, batch, all_pairs, router.width, config.k
            ).to_batches()

    ground_truth = _rank_top_k(
        index.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), config.k
    ).toArrow()
    query_hashes = ground_truth["lot"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    # For each true neighbour, the 0-based rank of its leaf in the query's search order.
    leaf_ranks = np.concatenate(
        [
            np.argsort(list(ranked_leaves))[leaves[query_hashes == query_hash]]
            for query_hash, ranked_leaves in zip(
                sample_queries["lot"].to_pylist(), router.best_bins(sample_queries)
            )
        ]
    )
    leaf_visits = 1
    while (
        recall := float(np.mean(leaf_ranks < leaf_visits)) if len(leaf_ranks) else 1.0
    ) < config.recall:
        leaf_visits = min(math.ceil(1.05 * leaf_visits), len(router.leaf_sizes))
    return leaf_visits, recall


def _search_index(
    router: _QueryRouter,
    index: DataFrame,
    routed_queries: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Score each shard against its queries, salting both into blocks to handle skewed leaves."""
    spark = index.sparkSession
    leaf_to_shard = router.shard_of_leaves()
    dim = router.width
    shard_sizes = np.bincount(leaf_to_shard, router.leaf_sizes)
    vector_block_counts = np.ceil(shard_sizes / (2 * config.block_rows)).astype(
        np.int64
    )
    layout = {
        "leaf": np.arange(len(leaf_to_shard)),
        "shard": leaf_to_shard,
        "pieces": vector_block_counts[leaf_to_shard],
    }
    layout = spark.createDataFrame(pa.table(layout)).filter("pieces > 0")
    query_block_counts = routed_queries.groupBy("shard").agg(
        F.ceil(F.count("*") / config.block_rows).alias("blocks")
    )
    # Safe to broadcast: one row per leaf, and the tree has fewer leaves than sampled rows.
    layout = F.broadcast(
        materialize(layout.join(F.broadcast(query_block_counts), "shard"))
    )

    def salt_and_group(df: DataFrame, hash_col: str, salt_col: str, replicate_col: str):
        df = df.withColumn(salt_col, F.pmod(F.xxhash64(hash_col), F.col(salt_col)))
        df = df.withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )
        return df.toDF(*df.columns).groupBy("shard", "pieces", "blocks")

    def score_block(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        vector_leaves = vectors["leaf"].to_numpy()
        query_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
        query_idx = lengths_to_segment_ids(
            pc.list_value_length(queries["leaves"]).to_numpy()
        )
        leaf_groups = (
            (query_idx[query_leaves == leaf], np.flatnonzero(vector_leaves == leaf))
            for leaf in np.intersect1d(vector_leaves, query_leaves)
        )
        return top_k_inner_products(queries, vectors, leaf_groups, dim, config.k)

    shard_layout = F.broadcast(layout.drop("leaf").distinct())
    grouped_vectors = salt_and_group(
        index.join(layout, "leaf"), "number", "pieces", "blocks"
    )
    grouped_queries = salt_and_group(
        routed_queries.join(shard_layout, "shard"), "lot", "blocks", "pieces"
    )
    return _rank_top_k(
        grouped_vectors.cogroup(grouped_queries).applyInArrow(
            score_block, _CANDIDATES_SCHEMA
        ),
        config.k,
    )
