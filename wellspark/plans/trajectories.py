"""Wellbore trajectories derived from each API number's latest survey."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.arrays import evaluate_once, zip_with_previous
from wellspark.functions.keys import extract_api_number, to_api14
from wellspark.functions.logic import all_not_null
from wellspark.operators.asof import asof_join
from wellspark.operators.joins import skew_join
from wellspark.plans.surveys import get_latest_responses, sorted_stations, parse_depths
from wellspark.sources.scratch import materialize

# Polyline simplification: the initial lookahead in stations, and the maximum station pairs per batch.
_INITIAL_LOOKAHEAD = 64
_CELLS_PER_STEP = 2_000_000


def build_trajectories(responses: DataFrame) -> DataFrame:
    """Return ``api14`` and ``stations`` in ascending MD, deduplicated to the first station per MD."""
    deduplicated = F.filter(
        zip_with_previous(sorted_stations()),
        lambda pair: ~pair["item"]["md"].eqNullSafe(pair["previous"]["md"]),
    )
    return parse_depths(get_latest_responses(responses)).select(
        "api14", deduplicated["item"].alias("stations")
    )


def compute_inclinations(
    trajectories: DataFrame, tolerance_ft: float = 0.5
) -> DataFrame:
    """Compute the inclination between adjacent stations, where 0 degrees is straight down.

    An interval is flagged ``impossible`` if its TVD change exceeds its length plus the tolerance.
    """
    intervals = (
        trajectories.select(
            "api14",
            F.posexplode(zip_with_previous("stations")).alias("interval_no", "pair"),
        )
        .where(F.col("interval_no") > 0)
        .select(
            "api14",
            "interval_no",
            F.col("pair.previous.md").alias("from_md"),
            F.col("pair.item.md").alias("to_md"),
            (F.col("pair.item.tvd") - F.col("pair.previous.tvd")).alias("tvd_change"),
        )
    )
    length = F.col("to_md") - F.col("from_md")
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("tvd_change") / length))
    return intervals.withColumns(
        {
            "inclination_degrees": F.degrees(F.acos(cosine)),
            "impossible": F.abs("tvd_change") - length > tolerance_ft,
        }
    )


def compute_perforation_depths(
    completions: DataFrame, trajectories: DataFrame
) -> DataFrame:
    """Convert each completion's perforation depths to TVD, or null outside the surveyed range."""
    md_to_tvd = {"top_perf_md": "top_perf_tvd", "bottom_perf_md": "bottom_perf_tvd"}
    perfs = completions.select(
        "well_key",
        to_api14(extract_api_number("wellhead_uwi")).alias("api14"),
        *md_to_tvd,
    )
    depths = perfs.select("api14", F.explode(F.array(*md_to_tvd)).alias("depth"))
    interpolated = interpolate_vertical_depths(
        depths.where(all_not_null("api14", "depth")).distinct(), trajectories
    )
    interpolated = materialize(interpolated)
    for md_col, tvd_col in md_to_tvd.items():
        lookup = interpolated.toDF("api14", md_col, tvd_col)
        perfs = skew_join(perfs, lookup, ["api14", md_col], "left")
    return perfs


def interpolate_vertical_depths(
    depths: DataFrame, trajectories: DataFrame
) -> DataFrame:
    """Linearly interpolate TVD for each ``api14`` and measured ``depth`` from the adjacent stations.

    An as-of join finds the preceding station, so the cost barely grows with survey length.
    """

    def with_next_station(stations: Column) -> Column:
        return F.transform(
            stations,
            lambda station, i: station.withField("below", F.get(stations, i + 1)),
        )

    sections = evaluate_once("stations", with_next_station)
    sections = trajectories.select(
        "api14", F.posexplode(sections).alias("place", "section")
    )
    sections = materialize(sections.select("api14", "place", "section.*"))
    joined = asof_join(
        depths, sections, ["api14"], "depth", "md", F.col("place"), fan_out=128
    )
    md_offset = F.col("depth") - F.col("md")
    tvd_offset = (F.col("below.tvd") - F.col("tvd")) * (
        md_offset / (F.col("below.md") - F.col("md"))
    )
    tvd = F.when(md_offset == 0, F.col("tvd")).otherwise(F.col("tvd") + tvd_offset)
    return joined.select(*depths.columns, tvd.alias("tvd"))


def simplify_trajectories(
    trajectories: DataFrame, tolerance_ft: float = 1.0
) -> DataFrame:
    """Select a small subset of stations that interpolates all other TVDs within the tolerance."""

    @F.pandas_udf("array<int>")
    def select_station_indexes(md: pd.Series, tvd: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if x is None else simplify_polyline(x, y, tolerance_ft)
                for x, y in zip(md, tvd)
            ]
        )

    simplified = trajectories.select(
        "api14",
        "stations",
        F.size("stations").alias("survey_stations"),
        select_station_indexes("stations.md", "stations.tvd").alias("kept"),
    )
    stations = F.inline(F.transform("kept", lambda index: F.get("stations", index)))
    return simplified.select("api14", "survey_stations", stations).select(
        "api14",
        F.col("md").alias("deviation_md"),
        F.col("tvd").alias("deviation_tvd"),
        "survey_stations",
    )


def simplify_polyline(md: np.ndarray, tvd: np.ndarray, tolerance: float) -> list[int]:
    """Return station indexes that satisfy the tolerance, using at most twice the minimum number.

    The optimum is a shortest path over valid shortcuts (Imai and Iri, 1988), which takes quadratic
    time to find. A beam search that expands only the farthest few stations at each level takes
    linear time. The beam is widened only until the result is optimal or within twice a lower bound.
    """
    if len(md) < 3:
        return list(range(len(md)))
    lower_bound = _station_count_lower_bound(md, tvd, tolerance)
    beam_width = 4
    while True:
        path, is_shortest = _beam_search(md, tvd, tolerance, beam_width)
        if is_shortest or len(path) <= 2 * lower_bound:
            return path
        beam_width *= 4


def _station_count_lower_bound(
    md: np.ndarray, tvd: np.ndarray, tolerance: float
) -> int:
    """Return a lower bound on the number of stations in any valid simplification.

    A shortcut shifted to start at any station it spans stays within twice the tolerance of the rest.
    Segments extended greedily with twice the tolerance therefore never fall behind the optimal path.
    """
    count, start = 1, 0
    while start < len(md) - 1:
        _, is_feasible = _find_shortcuts(md, tvd, np.array([start]), 2 * tolerance)
        count = count + 1
        start = start + max(1, np.count_nonzero(is_feasible) - 1)
    return count


def _beam_search(
    md: np.ndarray, tvd: np.ndarray, tolerance: float, beam_width: int
) -> tuple[list[int], bool]:
    """Search breadth first, expanding at most ``beam_width`` stations per level.

    Return the path and whether it is provably the shortest because no station was pruned.
    """
    # Tighten the tolerance slightly so that rounding errors cannot push a station beyond it.
    max_error = tolerance * (1 - 1e-9)
    batch_size = max(1, _CELLS_PER_STEP // len(md))
    predecessors = np.append(0, np.full(len(md) - 1, -1))
    frontier, is_shortest = np.array([0]), True
    while predecessors[-1] < 0:
        is_shortest &= len(frontier) <= beam_width
        frontier, reached = frontier[-beam_width:], []
        for starts in np.split(frontier, range(batch_size, len(frontier), batch_size)):
            is_shortcut, _ = _find_shortcuts(md, tvd, starts, max_error)
            ends = np.flatnonzero(is_shortcut.any(axis=0))
            ends = ends[predecessors[starts[0] + ends] < 0]
            predecessors[starts[0] + ends] = starts[is_shortcut[:, ends].argmax(axis=0)]
            reached.append(starts[0] + ends)
        frontier = np.sort(np.concatenate(reached))
    path = [len(md) - 1]
    while path[-1]:
        path.append(int(predecessors[path[-1]]))
    return path[::-1], is_shortest


def _find_shortcuts(
    md: np.ndarray, tvd: np.ndarray, starts: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether a segment can end at a station, and whether it can pass it.

    Rows correspond to ``starts``, and columns to the stations from the first start onward. Each
    station passed narrows the range of slopes within the tolerance. The lookahead grows only until
    all ranges are empty, so a tortuous wellbore is cheap to process regardless of its length.
    """
    lookahead = starts[-1] - starts[0] + _INITIAL_LOOKAHEAD
    while True:
        window = np.arange(starts[0], min(starts[0] + lookahead, len(md)))
        offsets = window - starts[:, None]
        run = np.where(offsets > 0, md[window] - md[starts, None], 1.0)
        rise = tvd[window] - tvd[starts, None]
        min_slope = np.maximum.accumulate(
            np.where(offsets > 0, (rise - tolerance) / run, -np.inf), axis=1
        )
        max_slope = np.minimum.accumulate(
            np.where(offsets > 0, (rise + tolerance) / run, np.inf), axis=1
        )
        if window[-1] == len(md) - 1 or (min_slope[:, -1] > max_slope[:, -1]).all():
            in_range = (min_slope <= rise / run) & (rise / run <= max_slope)
            return (offsets == 1) | (offsets > 1) & in_range, min_slope <= max_slope
        lookahead *= 4
