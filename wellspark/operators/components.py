"""Connected components using the large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (SoCC 2014). In practice the iteration count
grows logarithmically with the graph's diameter. Each step is a per-node minimum and a join, so a
node with millions of neighbours is never collected into a single task.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize


def with_connected_components(
    df: DataFrame, node_col: str, raw_edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest node in the connected component of each row's ``node_col``.

    ``raw_edges`` has two string or integer columns. Direction, duplicates and nulls are ignored.
    """
    edge_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*edge_cols).alias("high"), F.least(*edge_cols).alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low")).distinct()
    # Linked wells tend to have nearby IDs, so most paths fall within one batch of sorted edges.
    edges = edges.orderBy("low", "high").mapInArrow(_contract_local_edges, edges.schema)
    edges = materialize(edges)
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    labelled_df = skew_join(df, edges.toDF(node_col, output_col), [node_col], "left")
    return labelled_df.withColumn(output_col, F.coalesce(output_col, node_col))


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into stars using union-find, to reduce the iteration count."""
    for batch in batches:
        parents = {}
        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted(_find_root(parents, endpoint) for endpoint in edge)
            if low != high:
                parents[high] = low
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch([list(parents), roots], schema=batch.schema)


def _find_root(parents: dict, node: Hashable) -> Hashable:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_join(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = skew_join(edges, _get_min_neighbours(edges), ["high"])
    return joined_df.select(child.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each child node has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "role", "node")
    node_stats = endpoints.groupBy("node").agg(
        F.bool_or(F.col("role") == "high").alias("hangs"), F.count("*").alias("edges")
    )
    return node_stats.filter(F.col("hangs") & (F.col("edges") > 1)).isEmpty()
