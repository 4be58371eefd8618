"""Tests for approximate aggregates, sampling and validation splits against exact results."""

import numpy as np
import pytest

from tests.builders import count_rows
from tests.comparison import run_reference_sql
from wellspark import InputFolder
from wellspark.jobs.quality import validate_documents, validate_readings
from wellspark.plans.sampling import sample_wells
from wellspark.queries import audits, reports
from wellspark.queries.statements import load_sql


def test_approx_active_well_counts_are_within_five_percent(spark, rough_folder):
    readings_pdf = run_reference_sql(
        load_sql("well_readings"), rough_folder
    ).to_pandas()
    readings_pdf = readings_pdf[
        (readings_pdf.gas_production_volume > 0)
        | (readings_pdf.oil_production_volume > 0)
    ]
    periods = {"all": readings_pdf}
    for date_format in ("%Y", "%Y-%m"):
        periods.update(
            iter(readings_pdf.groupby(readings_pdf.date_time.dt.strftime(date_format)))
        )
    actual = reports.approx_active_wells(spark, rough_folder).collect()
    assert sorted(row.period_name for row in actual) == sorted(periods)
    for period, reading_count, *estimates in actual:
        exact_counts = [
            periods[period][key].nunique() for key in ("well_key", "full_key")
        ]
        assert reading_count == len(periods[period])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_pressure_quantiles_are_within_rank_tolerance(spark, rough_folder):
    readings_pdf = run_reference_sql(
        load_sql("field_readings"), rough_folder
    ).to_pandas()
    groups = {
        (field, year, gauge): np.sort(values)
        for gauge in ("tubing", "casing")
        for (field, year), values in readings_pdf[f"{gauge}_pressure"][
            lambda value: value > 0
        ].groupby([readings_pdf.field.map(repr), readings_pdf.date_time.dt.year])
    }
    actual = reports.get_approx_pressure_quantiles(spark, rough_folder).collect()
    assert len(actual) == len(groups)
    for field, year, gauge, count, *estimates in actual:
        values = groups[repr(field), year, gauge]
        assert count == len(values) and estimates == sorted(estimates)
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert abs(ranks - q * count).min() <= 0.005 * count + 1


def test_stratified_sample_takes_ten_percent_per_area_with_full_row_counts(
    spark, rough_folder
):
    sql = """
        SELECT left(well_key, 12) AS well, min(lower(trim(area_name, ' '))) AS area, count(*) AS n,
               (SELECT count(*) FROM readings r WHERE left(r.well_key, 12) = well) AS readings
        FROM completions WHERE well_key IS NOT NULL GROUP BY well
    """
    wells = [
        tuple(row.values()) for row in run_reference_sql(sql, rough_folder).to_pylist()
    ]
    sample = list(
        count_rows(audits.stratified_trial_sample(spark, rough_folder)).elements()
    )
    assert set(sample) <= set(wells) and len(set(sample)) == len(sample)
    for area in {well[1] for well in wells}:
        sample_size, stratum_size = (
            sum(well[1] == area for well in rows) for rows in (sample, wells)
        )
        assert sample_size >= 1 and abs(sample_size - stratum_size / 10) <= 1


def test_sample_depends_on_seed_but_not_row_order(spark, rough_folder):
    completions_df = InputFolder(spark, rough_folder)["completions"]
    sample = count_rows(sample_wells(completions_df, 0.3, seed=1))
    assert sample == count_rows(
        sample_wells(completions_df.repartition(5), 0.3, seed=1)
    )
    assert sample != count_rows(sample_wells(completions_df, 0.3, seed=2))


def test_validation_writes_every_row_exactly_once(spark, data_dir, target):
    inputs = InputFolder(spark, f"{data_dir}/sf0.001")
    valid_table = target["in"]
    rejected_table = target["out"]

    def count_output_rows():
        assert not rejected_table.read().isEmpty()
        return count_rows(valid_table.read()) + count_rows(
            rejected_table.read().drop("reason")
        )

    validate_readings(
        inputs["readings"], inputs["completions"], valid_table, rejected_table
    )
    assert count_output_rows() == count_rows(inputs["readings"])
    validate_documents(inputs["survey_responses"], "body", valid_table, rejected_table)
    assert count_output_rows() == count_rows(inputs["survey_responses"])
