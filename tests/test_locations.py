"""Tests for nearest neighbours, pads and wellhead mismatches against all-pairs brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import assert_rows_equal, make_completion, create_df
from wellspark.functions.geo import EARTH_RADIUS_M
from wellspark.plans.audits import find_wellhead_mismatches
from wellspark.plans.locations import find_nearest_neighbours, assign_pads

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_M)


def generate_nearby_points(rng, longitude, latitude, max_offset_m, count):
    def jitter(centre):
        return round(
            centre + rng.uniform(-max_offset_m, max_offset_m) * DEGREES_PER_METRE, 12
        )

    return [(jitter(longitude), jitter(latitude)) for _ in range(count)]


def create_surface_holes_df(spark, points, api=None):
    rows = [
        (api or f"{i:04d}", f"POINT ({x:.12f} {y:.12f})")
        for i, (x, y) in enumerate(points)
    ]
    return create_df(
        spark,
        "surface_holes",
        [*rows, *rows[:9], ("x", "POINT (0 0)"), (None, rows[0][1])],
    )


def haversine_distances(points_a, points_b):
    (x1, y1), (x2, y2) = (
        np.array(points_a).T[:, :, None],
        np.array(points_b).T[:, None, :],
    )
    sin_half_dlat = np.sin(np.radians(y2 - y1) / 2)
    sin_half_dlon = np.sin(np.radians(x2 - x1) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(y1)) * np.cos(np.radians(y2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


def test_nearest_neighbours_handle_dense_clusters_antimeridian_and_pole(spark):
    rng = random.Random(1)
    points = [
        *generate_nearby_points(rng, -151, 60, 3000, 150),
        *generate_nearby_points(rng, -151, 60, 2, 300),
        *[(-151.001, 60.001)] * 100,
        *[(179.999, 1), (-179.9985, 1), (20, 89.999), (-160, 89.998), (10, 10)],
    ]
    expected = {}
    for i, distances in enumerate(haversine_distances(points, points)):
        neighbours = sorted(
            (distance_m, j)
            for j, distance_m in enumerate(distances)
            if j != i and distance_m <= 500
        )
        for rank, (distance_m, j) in enumerate(neighbours[:3], 1):
            expected[f"{i:04d}", rank, f"{j:04d}"] = distance_m
    actual = find_nearest_neighbours(create_surface_holes_df(spark, points)).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row.distance_m for row in actual} == pytest.approx(expected)


def test_assign_pads_merges_clusters_only_within_distance_threshold(spark):
    rng = random.Random(2)
    points = [
        *generate_nearby_points(rng, 30, 0, 250, 120),
        *((40 + step * 29 * DEGREES_PER_METRE, 0) for step in range(12)),
        *[(179.9999, 0), (-179.9999, 0)],
    ]
    for longitude, separation_m in [(50, 31.5), (60, 32.5)]:
        points += generate_nearby_points(rng, longitude, 0, 1, 150)
        points += generate_nearby_points(
            rng, longitude + separation_m * DEGREES_PER_METRE, 0, 1, 150
        )
    adjacency = haversine_distances(points, points) <= 30
    labels = np.arange(len(points))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(points)).min(axis=1)
    ):
        labels = next_labels
    expected = [
        (f"{i:04d}", f"{pad:04d}", int((labels == pad).sum()))
        for i, pad in enumerate(labels)
    ]
    assert {size for _, _, size in expected} >= {2, 12, 150, 300}
    assert_rows_equal(
        assign_pads(create_surface_holes_df(spark, points)),
        expected,
        "api",
        "pad_api",
        "pad_wells",
    )


def test_wellhead_mismatches_use_nearest_surface_hole_for_skewed_api(spark):
    rng = random.Random(3)
    surface_holes = generate_nearby_points(rng, 10, 50, 2000, 400)
    wellheads = generate_nearby_points(rng, 10, 50, 5000, 200)
    completions = [
        make_completion(
            str(i), wellhead_uwi="1-2", wellhead_longitude=x, wellhead_latitude=y
        )
        for i, (x, y) in enumerate(wellheads)
    ]
    mismatches_df = find_wellhead_mismatches(
        create_df(spark, "completions", completions),
        create_surface_holes_df(spark, surface_holes, "12"),
    )
    min_distances = haversine_distances(wellheads, surface_holes).min(axis=1)
    expected = {
        str(i): distance_m
        for i, distance_m in enumerate(min_distances)
        if distance_m > 50
    }
    far_df = mismatches_df.filter(F.col("finding") == "far").select(
        "well_key", "distance_m"
    )
    assert dict(far_df.collect()) == pytest.approx(expected)
