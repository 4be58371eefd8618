"""Exact nearest-neighbour searches that scale linearly even where sites are densely clustered.

A grid alone is not enough: one cell may hold a third of all sites, making pairwise comparison
infeasible. Dense areas are recursively split into smaller bounding boxes, and each query prunes
the boxes that cannot contain a result. Sites are compared only within boxes of bounded size.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wellspark.functions.geo import distance_m, to_cartesian
from wellspark.operators.columns import union_batches
from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize

MAX_SITES_PER_BOX = 64

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# Covers the floating-point error of coordinates as large as the earth's radius.
_TOLERANCE_M = 1e-6


def find_nearest_in_area(
    queries: DataFrame,
    sites: DataFrame,
    k: int = 1,
    radius_m: float = math.inf,
    max_sites_per_box: int = MAX_SITES_PER_BOX,
) -> DataFrame:
    """Return the ``k`` sites nearest to each query's origin, including ties.

    Args:
        queries: Distinct rows with an ``origin`` point and an ``area`` to search. Rows that
            differ only in ``area`` form a single query over several areas.
        sites: Distinct rows of ``area`` and ``site``.
        radius_m: Maximum distance from the origin, inclusive.
        max_sites_per_box: Boxes with more sites than this are split.

    Returns:
        The columns of ``queries`` except ``area``, plus ``site`` and ``distance_m``.
    """
    query_key = [name for name in queries.columns if name != "area"]
    root_box = {"_parent": F.lit(""), "_box": F.lit("")}
    queries = queries.withColumns(
        {
            "_from": _to_cartesian("origin"),
            "_reach": F.lit(radius_m + _TOLERANCE_M),
            **root_box,
        }
    )
    sites = sites.withColumns({"_at": _to_cartesian("site"), **root_box})

    area_counts = sites.groupBy("area").count()
    dense_areas = materialize(
        area_counts.filter(F.col("count") > max_sites_per_box).drop("count")
    )
    if dense_areas.isEmpty():
        candidates = [_find_sites_in_range(queries, sites, query_key)]
    else:
        sparse_sites = skew_join(sites, dense_areas, ["area"], "left_anti")
        dense_inputs = (
            skew_join(rows, dense_areas, ["area"], "left_semi")
            for rows in (queries, sites)
        )
        candidates = [_find_sites_in_range(queries, sparse_sites, query_key)]
        candidates += _search_boxes(*dense_inputs, query_key, k, max_sites_per_box)

    rank = F.rank().over(_search_window(query_key).orderBy("distance_m"))
    nearby = union_batches(candidates).filter(F.col("distance_m") <= radius_m)
    return nearby.withColumn("_place", rank).filter(F.col("_place") <= k).drop("_place")


def find_nearest_sites(
    sites: DataFrame,
    k: int,
    radius_m: float,
    max_sites_per_box: int = MAX_SITES_PER_BOX,
) -> DataFrame:
    """Return the ``k`` nearest sites to each distinct ``site`` (as ``origin``), itself included."""
    cell_size = 4 * radius_m
    position = _to_cartesian("site")
    queries = _explode_nearby_cells(
        sites, position, position, radius_m, cell_size
    ).withColumnRenamed("site", "origin")
    indexed_sites = sites.withColumn("area", _grid_cell(position, cell_size))
    return find_nearest_in_area(queries, indexed_sites, k, radius_m, max_sites_per_box)


def clique_cell(site_col: str, radius_m: float) -> Column:
    """Return the site's grid cell, sized so that any two sites in it are within ``radius_m``."""
    return _grid_cell(_to_cartesian(site_col), 0.99 * radius_m / math.sqrt(len(_AXES)))


def find_adjacent_cliques(
    sites: DataFrame, radius_m: float, max_sites_per_box: int = MAX_SITES_PER_BOX
) -> DataFrame:
    """Return the (``clique``, ``other``) pairs whose closest sites are within ``radius_m``.

    ``sites`` has distinct rows of ``site`` and ``clique``, any label for its ``clique_cell``. A
    cell has a bounded number of neighbouring cells, however many sites they hold. Most cell pairs
    are resolved by their bounding boxes or by one site from each; only the rest need a full search.
    """
    cell_size = 4 * radius_m
    boxes = _compute_bounding_boxes(
        sites.withColumn("_at", _to_cartesian("site")),
        ["clique"],
        F.min("site").alias("site"),
    )
    other_boxes = boxes.select(
        _grid_cell(F.col("_low"), cell_size).alias("area"), F.struct("*").alias("other")
    )
    # The other box is indexed by its low corner, which may lie one box further away.
    nearby_cells = _explode_nearby_cells(
        boxes, F.col("_low"), F.col("_high"), 2 * radius_m, cell_size
    )
    min_distance = _box_distance(
        F.col("_low"), F.col("_high"), F.col("other._low"), F.col("other._high")
    )
    pairs = materialize(
        nearby_cells.join(other_boxes, "area")
        .filter(
            (F.col("clique") < F.col("other.clique"))
            & (min_distance <= radius_m + _TOLERANCE_M)
        )
        .select(
            "clique",
            F.col("other.clique").alias("other"),
            (distance_m("site", "other.site") <= radius_m).alias("settled"),
        )
    )
    queries = skew_join(sites, pairs.filter(~F.col("settled")), ["clique"]).select(
        "clique", "other", F.col("site").alias("origin"), F.col("other").alias("area")
    )
    matches = find_nearest_in_area(
        queries,
        sites.withColumnRenamed("clique", "area"),
        1,
        radius_m,
        max_sites_per_box,
    )
    return union_batches([pairs.filter("settled"), matches]).select("clique", "other")


def _search_boxes(
    queries: DataFrame,
    sites: DataFrame,
    query_key: list[str],
    k: int,
    max_sites_per_box: int,
) -> Iterator[DataFrame]:
    """Split dense boxes level by level, yielding the candidates in each level's leaf boxes."""
    needs_split = (F.col("_sites") > max_sites_per_box) & (
        _longest_side() > _TOLERANCE_M
    )
    queries = queries.drop("_box")
    while True:
        boxes = materialize(_compute_bounding_boxes(sites, ["area", "_parent", "_box"]))
        candidate_boxes = _find_candidate_boxes(queries, boxes, query_key, k)
        if boxes.filter(needs_split).isEmpty():
            yield _find_sites_in_range(candidate_boxes, sites, query_key)
            return
        candidate_boxes = materialize(candidate_boxes)
        yield _find_sites_in_range(
            candidate_boxes.filter(~needs_split), sites, query_key
        )
        queries = candidate_boxes.filter(needs_split).select(
            *query_key, "area", "_from", "_reach", F.col("_box").alias("_parent")
        )
        sites = materialize(_split_boxes(sites, boxes.filter(needs_split)))


def _find_candidate_boxes(
    queries: DataFrame, boxes: DataFrame, query_key: list[str], k: int
) -> DataFrame:
    """Join each query to the boxes within its search radius.

    A box with at least ``k`` sites caps the radius at the distance to its farthest corner.
    """
    origin = F.col("_from")
    low = F.col("_low")
    high = F.col("_high")
    in_range = _box_distance(origin, origin, low, high) <= F.col("_reach")
    max_distance = _euclidean_norm(
        [F.greatest(origin[a] - low[a], high[a] - origin[a]) for a in _AXES]
    )
    radius_bound = F.min(F.when(F.col("_sites") >= k, max_distance)).over(
        _search_window(query_key)
    )
    return (
        skew_join(queries, boxes, ["area", "_parent"], where=in_range)
        .withColumn("_reach", F.least("_reach", radius_bound + _TOLERANCE_M))
        .filter(in_range)
    )


def _find_sites_in_range(
    candidate_boxes: DataFrame, sites: DataFrame, query_key: list[str]
) -> DataFrame:
    in_range = _euclidean_norm(
        [F.col("_at")[a] - F.col("_from")[a] for a in _AXES]
    ) <= F.col("_reach")
    pairs = skew_join(
        candidate_boxes, sites.drop("_parent"), ["area", "_box"], where=in_range
    )
    return pairs.select(
        *query_key, "site", distance_m("origin", "site").alias("distance_m")
    )


def _split_boxes(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign the sites in ``boxes`` to child boxes, each identified by its path from the root."""
    offsets = [
        (F.col("_at")[a] - F.col("_low")[a]) / _longest_side() * _SPLITS_PER_AXIS
        for a in _AXES
    ]
    path_digits = [
        F.least(F.floor(offset), F.lit(_SPLITS_PER_AXIS - 1)).cast("string")
        for offset in offsets
    ]
    return skew_join(sites, boxes, ["area", "_parent", "_box"]).select(
        "area",
        "site",
        "_at",
        F.col("_box").alias("_parent"),
        F.concat("_box", *path_digits).alias("_box"),
    )


def _compute_bounding_boxes(
    sites: DataFrame, key: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    return sites.groupBy(*key).agg(
        F.count("*").alias("_sites"),
        F.struct(*(F.min(f"_at.{axis}").alias(axis) for axis in _AXES)).alias("_low"),
        F.struct(*(F.max(f"_at.{axis}").alias(axis) for axis in _AXES)).alias("_high"),
        *extra_aggregates,
    )


def _explode_nearby_cells(
    rows: DataFrame, low: Column, high: Column, radius_m: float, cell_size: float
) -> DataFrame:
    """Explode each row into one row per grid cell (``area``) within ``radius_m`` of its box."""
    buffer_m = radius_m + _TOLERANCE_M
    for axis in _AXES:
        first = F.floor((low[axis] - buffer_m) / cell_size)
        last = F.floor((high[axis] + buffer_m) / cell_size)
        rows = rows.withColumn(axis, F.explode(F.sequence(first, last)))
    return rows.withColumn("area", F.struct(*_AXES)).drop(*_AXES)


def _search_window(query_key: list[str]) -> WindowSpec:
    """Return a per-query window. The leading hash lets the sort compare numbers, not structs."""
    return Window.partitionBy(F.xxhash64(*query_key), *query_key)


def _to_cartesian(site_col: str) -> Column:
    return F.struct(
        *(value.alias(axis) for axis, value in to_cartesian(site_col).items())
    )


def _grid_cell(position: Column, cell_size: float) -> Column:
    return F.struct(
        *(F.floor(position[axis] / cell_size).alias(axis) for axis in _AXES)
    )


def _longest_side() -> Column:
    return F.greatest(*(F.col("_high")[axis] - F.col("_low")[axis] for axis in _AXES))


def _box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum Euclidean distance between two boxes."""
    return _euclidean_norm(
        [
            F.greatest(other_low[a] - high[a], low[a] - other_high[a], F.lit(0.0))
            for a in _AXES
        ]
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
