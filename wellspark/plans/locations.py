"""Well locations: parsed coordinates, pad assignment and nearest neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.geo import is_valid_point, parse_point
from wellspark.functions.logic import all_not_null
from wellspark.functions.numbers import parse_decimal
from wellspark.functions.text import contains_ignore_case
from wellspark.functions.times import parse_day
from wellspark.operators.components import with_connected_components
from wellspark.operators.joins import (
    two_sided_skew_left_join,
    skew_join,
    with_group_aggregates,
)
from wellspark.operators.proximity import (
    clique_cell,
    find_nearest_sites,
    find_adjacent_cliques,
)
from wellspark.operators.ranking import first_per_key, top_n_per_key
from wellspark.sources.scratch import materialize


def filter_by_state(bottom_holes: DataFrame, state_text: str) -> DataFrame:
    """Filter by a substring of the state name. Note that ``ak`` matches North Dakota, not Alaska."""
    return bottom_holes.filter(contains_ignore_case("state_name", state_text))


def parse_bottom_holes(bottom_holes: DataFrame, state_text: str) -> DataFrame:
    """Parse the state's bottom holes into the master's columns; unparseable values become null."""
    return filter_by_state(bottom_holes, state_text).select(
        F.col("api").alias("api_fm"),
        F.col("histoper").alias("original_operator"),
        F.col("symcode").alias("primary_fluid"),
        F.col("symcode").alias("well_status"),
        F.col("fmattd").alias("pool_name"),
        parse_decimal("elev_kb").alias("kb_elevation"),
        parse_decimal("td").alias("total_depth_md"),
        parse_day("spud_date", allow_time=True).alias("spud_date"),
        *parse_coordinates("shape", "sandface"),
    )


def parse_coordinates(shape_col: str, prefix: str) -> list[Column]:
    """Parse point text into ``<prefix>_longitude`` and ``<prefix>_latitude`` columns."""
    point = parse_point(shape_col)
    return [point[axis].alias(f"{prefix}_{axis}") for axis in ("longitude", "latitude")]


def join_hole_locations(
    bottom_holes: DataFrame, surface_holes: DataFrame, state_text: str
) -> DataFrame:
    """Left join the state's bottom holes to wellheads by API number, without deduplicating."""
    parsed_holes = parse_bottom_holes(bottom_holes, state_text)
    return two_sided_skew_left_join(
        parsed_holes, _parse_wellheads(surface_holes), ["api_fm"]
    )


def get_location_per_api(
    bottom_holes: DataFrame, surface_holes: DataFrame, state_text: str
) -> DataFrame:
    """Return the first ``join_hole_locations`` row per API number, sorted ascending, nulls last.

    Both sides are deduplicated before the join, so duplicate API numbers cause no fan-out.
    """

    def deduplicate_by_api(df: DataFrame) -> DataFrame:
        order_by = [F.asc_nulls_last(name) for name in df.columns]
        return first_per_key(df.filter(all_not_null("api_fm")), ["api_fm"], order_by)

    unique_holes = deduplicate_by_api(parse_bottom_holes(bottom_holes, state_text))
    return unique_holes.join(
        deduplicate_by_api(_parse_wellheads(surface_holes)), "api_fm", "left"
    )


def get_valid_sites(holes: DataFrame) -> DataFrame:
    """Return ``api`` and ``site`` for holes with an API number and a valid point."""
    sites = holes.select("api", parse_point("shape").alias("site"))
    return sites.filter(all_not_null("api") & is_valid_point("site"))


def find_nearest_neighbours(
    holes: DataFrame, count: int = 3, within_m: float = 500.0
) -> DataFrame:
    """Find each hole's ``count`` nearest neighbours within ``within_m``; API number breaks ties.

    The search runs once per distinct site. Only the first ``count + 1`` holes at a site are
    candidate neighbours, so a placeholder site with a million holes costs no more than any other.
    """
    hole_sites = _deduplicate_sites(holes)
    nearest_sites = find_nearest_sites(
        hole_sites.select("site").distinct(), count + 1, within_m
    )
    eligible_holes = top_n_per_key(
        hole_sites, ["site"], ["api"], count + 1, "_place"
    ).drop("_place")
    candidates = skew_join(
        nearest_sites,
        eligible_holes.withColumnRenamed("api", "neighbour_api"),
        ["site"],
    )

    order_by = ["distance_m", "neighbour_api"]
    top_candidates = top_n_per_key(
        candidates, ["origin"], order_by, count + 1, "_place"
    )
    pairs = skew_join(
        hole_sites.withColumnRenamed("site", "origin"),
        top_candidates,
        ["origin"],
        where=F.col("api") != F.col("neighbour_api"),
    )
    nearest = top_n_per_key(pairs, ["api"], order_by, count, "neighbour_no")
    return nearest.select("api", "neighbour_no", "neighbour_api", "distance_m")


def assign_pads(surface_holes: DataFrame, within_m: float = 30.0) -> DataFrame:
    """Cluster wellheads into pads: connected components with edges no longer than ``within_m``."""
    cells = _deduplicate_sites(surface_holes).withColumn(
        "cell", clique_cell("site", within_m)
    )
    wellheads = materialize(
        with_group_aggregates(cells, ["cell"], clique=F.min("api")).drop("cell")
    )
    edges = find_adjacent_cliques(
        wellheads.select("site", "clique").distinct(), within_m
    )
    return with_group_aggregates(
        with_connected_components(wellheads, "clique", edges, "pad_api"),
        ["pad_api"],
        pad_wells=F.count("*"),
        pad_longitude=F.avg("site.longitude"),
        pad_latitude=F.avg("site.latitude"),
    ).drop("site", "clique")


def _parse_wellheads(surface_holes: DataFrame) -> DataFrame:
    return surface_holes.select(
        F.col("api").alias("api_fm"), *parse_coordinates("shape", "wellhead")
    )


def _deduplicate_sites(holes: DataFrame) -> DataFrame:
    return materialize(first_per_key(get_valid_sites(holes), ["api"], ["site"]))
