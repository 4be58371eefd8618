"""Jobs that quarantine invalid input or sample the input for trial runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.operators import documents
from wellspark.plans import readings as reading_rules
from wellspark.plans import sampling
from wellspark.sources.scratch import materialize
from wellspark.sources.tables import Table


def validate_readings(
    readings: DataFrame, completions: DataFrame, valid: Table, quarantine: Table
) -> None:
    """Write each reading to either ``valid`` or ``quarantine``, the latter with a ``reason``."""
    _write_valid_and_quarantined(
        reading_rules.with_reject_reason(readings, completions), valid, quarantine
    )


def validate_documents(
    df: DataFrame, column: str, valid: Table, quarantine: Table
) -> None:
    """Write each JSON document to ``valid`` or ``quarantine``, the latter with a ``reason``."""
    _write_valid_and_quarantined(
        materialize(documents.with_json_reject_reason(df, column)), valid, quarantine
    )


def write_trial_sample(
    completions: DataFrame,
    readings: DataFrame,
    sampled_completions: Table,
    sampled_readings: Table,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Sample wells stratified by area, write all their rows, and return per-well row counts."""
    wells = materialize(sampling.sample_wells(completions, fraction, seed))
    sampled_completions.replace(sampling.filter_by_wells(completions, wells))
    sampled_readings.replace(sampling.filter_by_wells(readings, wells))
    wells_with_counts = sampling.with_row_count(
        wells, sampled_completions.read(), "completion_rows"
    )
    return sampling.with_row_count(
        wells_with_counts, sampled_readings.read(), "reading_rows"
    )


def _write_valid_and_quarantined(
    df: DataFrame, valid: Table, quarantine: Table
) -> None:
    valid.replace(df.filter(F.col("reason").isNull()).drop("reason"))
    quarantine.replace(df.filter(F.col("reason").isNotNull()))
