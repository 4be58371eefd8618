"""Exact Jaccard self-join on word shingles, using prefix filtering under several global orderings.

1. Deduplicate identical texts and count each shingle across the distinct texts.
2. Compute each text's prefix under each ordering. Most texts have only unique shingles there and
   are pruned.
3. Assign texts that share a shingle in the first prefix to a bucket, keyed by the text with the
   highest ``commonness``. Each text is thus shuffled to a few buckets instead of once per shingle.
4. Within each bucket, verify the pairs that pass the filters for all orderings. Large buckets are
   split into tiles so that no task receives more than two tiles.

Shingles are compared by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.blocks import Shards
from wellspark.llm.occurrences import with_corpus_counts
from wellspark.llm.rows import unnest_row, nest_row
from wellspark.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    find_linked_pairs,
    compute_prefixes,
)
from wellspark.llm.storage import working_space
from wellspark.llm.texts import select_id_and_text, text_key, estimate_total_bytes
from wellspark.operators.components import with_connected_components
from wellspark.operators.joins import skew_join, with_group_aggregates
from wellspark.operators.ranking import first_per_key
from wellspark.sources.scratch import materialize

# Approximate limits on the number of shingles and texts per tile.
TILE_SHINGLES = 400_000
TILE_TEXTS = 800

_SHINGLE_SETS_SCHEMA = (
    "key binary, first_id long, n_shingles long, commonness double, "
    "shingles array<long>, in_prefix array<byte>, first_prefix array<long>"
)


def find_similarity_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component of the similarity
    graph, including its own. Null texts and texts without words match nothing. Duplicate rows and
    rows that share an id are separate documents. A row with a null id is matched like any other,
    and its ``component_id`` is null only if every id in its component is null.

    Pairs that are already connected are not compared, so runtime is linear in the size of a large
    group of near-duplicates.
    """
    return _assign_components(docs, rule).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_similarity_groups``, preserving all columns.

    The row with the lowest ``doc_id`` is kept. Ties are broken by text hash, then by row hash.
    """

    def build_dedup_key(key: Column) -> Column:
        doc_id = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
        return F.concat(key, doc_id.cast("binary"))

    representatives = _assign_components(docs, rule).filter("leads")
    representatives = representatives.select(
        build_dedup_key(F.col("key")).alias("identity")
    ).distinct()
    tie_breaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduped = first_per_key(
        nest_row(docs, identity=build_dedup_key(text_key())),
        ["identity"],
        [tie_breaker],
    )
    return unnest_row(deduped.join(representatives, "identity", "left_semi"))


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct texts and map each document to its representative.

    Each text is represented by the lowest ``doc_id`` with that text. Unlike the number of groups,
    the number of pairs can grow quadratically with the number of near-duplicates.

    Returns:
        The pairs, with ``left_id``, ``right_id`` (at least ``left_id``) and ``jaccard``, and a
        mapping with ``doc_id`` and ``representative_id`` for every input row.
    """
    with working_space(docs.sparkSession) as persist_result:
        sets = _build_shingle_sets(docs, rule)
        singleton_group_cols = {"group": F.col("node"), "is_main": F.lit(False)}
        assignments = _assign_buckets(sets, rule).withColumns(singleton_group_cols)
        edges = _compare(
            _assign_tile_pairs(assignments), sets, rule, every_link=True
        ).distinct()
        for side in ("left", "right"):
            ids = sets.select(
                F.col("node").alias(side), F.col("first_id").alias(f"{side}_id")
            )
            edges = skew_join(edges, ids, [side])
        ids = F.array_sort(F.array("left_id", "right_id"))
        edges = persist_result(
            edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")
        )
    doc_mapping = with_group_aggregates(
        _get_doc_keys(docs), ["key"], representative_id=F.min("doc_id")
    )
    return edges, doc_mapping.drop("key")


def _get_doc_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key")
    )


def _assign_components(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    with working_space(docs.sparkSession) as persist_result:
        texts = _cluster_texts(_build_shingle_sets(docs, rule), rule)
        representative = F.min(
            F.struct(F.isnull("first_id").alias("lacks_id"), "first_id", "key")
        )
        texts = with_group_aggregates(texts, ["group"], leader=representative)
        texts = persist_result(texts.select("key", "n_shingles", "leader"))
    is_empty = F.col("n_shingles") == 0
    component_id = F.when(is_empty, F.col("doc_id")).otherwise(F.col("leader.first_id"))
    is_representative = F.col("doc_id").eqNullSafe(component_id) & (
        F.col("key") == F.col("leader.key")
    )
    joined = skew_join(_get_doc_keys(docs), texts, ["key"], match_nulls=True)
    return joined.withColumns(
        {"component_id": component_id, "leads": is_representative}
    )


def _build_shingle_sets(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build one shingle set row per distinct text, with a unique ``node`` id."""

    def extract_shingles(chunk: pa.Table) -> ShingleSets:
        return ShingleSets(chunk["text"], rule.shingle_words)

    def build_prefix_table(
        chunk: pa.Table, sets: ShingleSets, counts: np.ndarray
    ) -> pa.Table:
        base_columns = {
            "key": chunk["key"],
            "first_id": chunk["first_id"],
            "n_shingles": sets.sizes,
        }
        return pa.table(base_columns | compute_prefixes(sets, counts, rule))

    shards = Shards.for_text(docs.sparkSession, estimate_total_bytes(docs))
    texts = (
        select_id_and_text(docs).groupBy("text").agg(F.min("doc_id").alias("first_id"))
    )
    texts = texts.withColumn("key", text_key())
    sets = with_corpus_counts(
        texts,
        F.xxhash64("key"),
        shards,
        extract_shingles,
        build_prefix_table,
        _SHINGLE_SETS_SCHEMA,
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _assign_buckets(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign texts to candidate buckets.

    Returns:
        Rows with ``bucket``, ``node``, ``weight`` (the fraction of a tile the text fills),
        ``tiles`` (the bucket's tile count) and ``hub`` (its text with the highest ``commonness``).
    """
    node_cols = ["node", "n_shingles", "commonness", "shared"]
    postings = sets.withColumn("shared", F.size("in_prefix").cast("long"))
    postings = postings.select(*node_cols, F.explode("first_prefix").alias("shingle"))
    hub = F.max(F.struct("commonness", "node"))["node"]
    buckets = postings.groupBy("shingle").agg(
        hub.alias("bucket"), F.count("*").alias("texts")
    )
    assignments = skew_join(postings, buckets.filter("texts > 1"), ["shingle"])
    # Cast weights to decimal so that their sum does not depend on aggregation order.
    weight = F.least(
        F.greatest(F.col("shared") / TILE_SHINGLES, F.lit(1 / TILE_TEXTS)), F.lit(1)
    )
    assignments = with_group_aggregates(
        assignments.select(
            "bucket", *node_cols, weight.cast("decimal(7,6)").alias("weight")
        ).distinct(),
        ["bucket"],
        tiles=F.ceil(F.sum("weight")).cast("long"),
        hub=hub,
        smallest=F.min("n_shingles"),
    )
    is_candidate = rule.is_reached(
        F.col("shared"), F.col("n_shingles") + F.col("smallest")
    )
    return materialize(
        assignments.filter(is_candidate).select(
            "bucket", "node", "weight", "tiles", "hub"
        )
    )


def _cluster_texts(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Label each distinct text with its connected component in a ``group`` column.

    The first pass hash-partitions each large bucket into tiles with two different salts, replicates
    the hub to every tile, and compares texts within tiles only. This connects most of a group of
    near-duplicates, even if they are similar only to their original. The second pass compares texts
    still outside the bucket's largest group with the whole bucket, which makes the result exact.
    """
    assignments = _assign_buckets(sets, rule)
    texts = sets.select("node", "key", "first_id", "n_shingles")
    node, num_tiles = F.col("node"), F.col("tiles")
    tile_ids = F.when(node == F.col("hub"), F.sequence(F.lit(0), num_tiles - 1))
    tile_ids = tile_ids.otherwise(F.array(F.pmod(F.xxhash64(node, "deal"), num_tiles)))
    cells = (
        assignments.withColumn(
            "deal", F.explode(F.sequence(F.lit(0), (num_tiles > 1).cast("int")))
        )
        .withColumn("tile", F.explode(tile_ids))
        .withColumns({"cell": F.array("deal", "tile"), "group": node})
    )
    texts = with_connected_components(
        texts, "node", materialize(_compare(cells, sets, rule)), "group"
    )

    large_buckets = assignments.filter("tiles > 1")
    if large_buckets.isEmpty():
        return texts
    large_buckets = materialize(
        large_buckets.join(texts.select("node", "group"), "node")
    )
    group_sizes = large_buckets.groupBy("bucket", "group").count()
    main_groups = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("main")
    )
    large_buckets = skew_join(large_buckets, main_groups, ["bucket"]).withColumn(
        "is_main", F.expr("group = main")
    )
    edges = materialize(_compare(_assign_tile_pairs(large_buckets), sets, rule))
    return with_connected_components(
        texts.withColumnRenamed("group", "part"), "part", edges, "group"
    )


def _assign_tile_pairs(assignments: DataFrame) -> DataFrame:
    """Replicate each text to every tile pair (``cell``) in its bucket that includes its tile.

    Texts in the main group get dedicated tiles, which are not paired with each other.
    """

    def count_tiles(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0))).cast(
            "long"
        )

    is_main = F.col("is_main")
    num_other_tiles = F.col("others")
    num_main_tiles = F.col("mains")
    tile_counts = {"others": count_tiles(~is_main), "mains": count_tiles(is_main)}
    assignments = with_group_aggregates(assignments, ["bucket"], **tile_counts)
    node_hash = F.xxhash64("node")
    tile = F.when(
        is_main, num_other_tiles + F.pmod(node_hash, num_main_tiles)
    ).otherwise(F.pmod(node_hash, num_other_tiles))
    max_paired_tile = (
        F.when(is_main, num_other_tiles).otherwise(num_other_tiles + num_main_tiles) - 1
    )
    return (
        assignments.filter(num_other_tiles > 0)
        .withColumn("tile", tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_paired_tile)))
        .withColumn("cell", F.array_sort(F.array("tile", "partner")))
    )


def _compare(
    cells: DataFrame, sets: DataFrame, rule: SimilarityConfig, every_link: bool = False
) -> DataFrame:
    """Find similarity edges between texts of different groups within each cell.

    A cell with two tiles compares only cross-tile pairs. Unless ``every_link`` is set, each cell
    returns edges between groups, at most one per text.
    """

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        node, group, tile = (
            cell[name].to_numpy() for name in ("node", "group", "tile")
        )
        is_candidate = group[:, None] != group
        if tile.min() != tile.max():
            is_candidate &= tile[:, None] != tile
        left, right, overlap = find_linked_pairs(cell, is_candidate, rule)
        if every_link:
            sizes = cell["n_shingles"].to_numpy()
            jaccard = overlap / (sizes[left] + sizes[right] - overlap)
            return pa.table(
                {"left": node[left], "right": node[right], "jaccard": jaccard}
            )
        root_group = group[_find_component_roots(len(node), left, right)]
        return pa.table(
            {
                "left": root_group[root_group != group],
                "right": group[root_group != group],
            }
        )

    cells_with_shingles = skew_join(
        cells.select("bucket", "cell", "tile", "group", "node"),
        sets.filter(F.size("in_prefix") > 0).select(
            "node", "n_shingles", "shingles", "in_prefix"
        ),
        ["node"],
    )
    schema = "left long, right long" + (", jaccard double" if every_link else "")
    return cells_with_shingles.groupBy("bucket", "cell").applyInArrow(
        compare_cell, schema
    )


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each row's connected component within a cell."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
