"""The well master: one row per well, derived from its latest completion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.functions import ColumnOrName
from wellspark.functions.keys import (
    extract_api_number,
    completion_rank,
    restore_identifier,
    extract_well_key,
)
from wellspark.functions.logic import all_not_null
from wellspark.functions.text import contains_ignore_case, is_one_of
from wellspark.operators.joins import two_sided_skew_left_join, skew_join
from wellspark.operators.ranking import (
    first_per_key,
    max_per_key_with_ties,
    with_global_row_number,
)
from wellspark.plans.locations import get_location_per_api
from wellspark.settings import Settings
from wellspark.sources.csv_files import NULL_TEXT


def filter_by_areas(completions: DataFrame, areas: Sequence[str]) -> DataFrame:
    return completions.filter(is_one_of("area_name", areas))


def get_distinct_wells(completions: DataFrame) -> DataFrame:
    """Return the ``well_key`` of every well that has a completion."""
    keyed = completions.filter(all_not_null("well_key"))
    return keyed.select(extract_well_key("well_key").alias("well_key")).distinct()


def select_master_columns(completions: DataFrame) -> DataFrame:
    """Select the completion columns used by the master, renamed to match its schema."""
    return completions.select(
        "well_key",
        extract_api_number("wellhead_uwi").alias("api_fm"),
        F.col("state_name").alias("province_state"),
        "county_parrish",
        "area_name",
        "field_name",
        "well_name",
    )


def get_latest_completions(
    completions: DataFrame, tiebreakers: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each well's highest-ranked completion with its full key, using ``tiebreakers`` on ties."""
    order = [completion_rank("well_key").desc_nulls_last(), *tiebreakers]
    return first_per_key(
        completions.filter(all_not_null("well_key")),
        [extract_well_key("well_key")],
        order,
    )


def clean_attributes(attributes: DataFrame) -> DataFrame:
    """Replace ``NA`` with null in the manually maintained attributes, regardless of source format."""
    return attributes.withColumns(
        {name: F.nullif(name, F.lit(NULL_TEXT)) for name in attributes.columns}
    )


def join_attributes(completions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join completions to all matching attribute rows on the full completion key."""
    return two_sided_skew_left_join(
        completions, clean_attributes(attributes), ["well_key"]
    )


def get_representative_completions(completions: DataFrame) -> DataFrame:
    """Return each well's latest completion, breaking ties by area, field, key and the other columns."""
    projected = select_master_columns(completions)
    return get_latest_completions(projected, [*_area_order(), *projected.columns])


def build_basic_master(
    completions: DataFrame, attributes: DataFrame, areas: Sequence[str]
) -> DataFrame:
    """Build one row per well from its latest completion in ``areas`` and that completion's attributes.

    Conflicting attribute rows resolve to the one that sorts first. Both sides are deduplicated by
    key before the join, so duplicate keys cannot cause fan-out.
    """
    latest = get_representative_completions(filter_by_areas(completions, areas))
    # Aggregating tells the optimizer that the keys are unique, so it can eliminate the join when
    # the caller uses no attribute columns.
    values = F.struct(*attributes.drop("well_key").columns)
    min_per_key = (
        clean_attributes(attributes)
        .groupBy("well_key")
        .agg(F.min(values).alias("least"))
    )
    deduplicated = min_per_key.select("well_key", "least.*")
    return latest.join(deduplicated, "well_key", "left").withColumn(
        "well_key", extract_well_key("well_key")
    )


def is_storage(storage_text: str) -> Column:
    """Return whether the well is in a gas storage field. The check is case-sensitive and never null."""
    return F.coalesce(F.col("field_name").contains(storage_text), F.lit(False))


def label_storage(master: DataFrame, storage_text: str, label: str) -> DataFrame:
    """Assign storage wells to a separate area, since their gas is not new production."""
    area = F.when(is_storage(storage_text), label).otherwise(F.col("area_name"))
    return master.withColumn("area_name", area)


def join_locations(
    master: DataFrame, locations: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Left join wells to all matching locations on API number."""
    return skew_join(master, locations, ["api_fm"], "left", match_nulls=match_nulls)


def build_enriched_master(
    master: DataFrame,
    bottom_holes: DataFrame,
    surface_holes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Enrich the basic master with the storage label and one map location per well."""
    labelled = label_storage(master, settings.storage_text, settings.storage_label)
    locations = get_location_per_api(bottom_holes, surface_holes, settings.state_text)
    return join_locations(labelled, locations)


def get_latest_completions_with_ties(completions: DataFrame) -> DataFrame:
    """Return each well's highest-ranked completions; ``tied_rows`` above 1 requires a tiebreaker."""
    ranked = completions.filter(all_not_null("well_key")).select(
        extract_well_key("well_key").alias("well_key"),
        F.col("well_key").alias("completion_key"),
        completion_rank("well_key").alias("completion_rank"),
        "well_name",
    )
    return max_per_key_with_ties(ranked, ["well_key"], "completion_rank")


def number_completions(completions: DataFrame) -> DataFrame:
    """Assign each completion a global ``list_position``, ordered by area, field, key and name."""
    projected = completions.select("area_name", "field_name", "well_key", "well_name")
    order = [*_area_order(), "well_key", "well_name", "area_name", "field_name"]
    return with_global_row_number(projected, order, "list_position")


def repair_api_numbers(completions: DataFrame) -> DataFrame:
    """Normalize each completion's API number to plain digits and compare it with the one in its UWI."""
    return completions.select(
        "well_key",
        "api_fm",
        restore_identifier("api_fm").alias("api_digits"),
        extract_api_number("wellhead_uwi").alias("uwi_api"),
    ).withColumn("agrees", F.col("api_digits") == F.col("uwi_api"))


def sample_completions(completions: DataFrame, area_text: str, size: int) -> DataFrame:
    """Return the first ``size`` completions, ordered by key, whose area contains ``area_text``."""
    candidates = completions.filter(
        all_not_null("well_key") & contains_ignore_case("area_name", area_text)
    )
    return candidates.orderBy(schemas.COMPLETIONS.names).limit(size)


def get_sampled_wells(sample: DataFrame) -> DataFrame:
    """Return one row per sampled well, with all columns of its latest sampled completion."""
    latest = get_latest_completions(sample, schemas.COMPLETIONS.names)
    return latest.withColumn("well_key", extract_well_key("well_key"))


def _area_order() -> list[Column]:
    return [F.lower("area_name"), F.lower("field_name")]
