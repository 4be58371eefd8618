"""Property-based tests that check invariants on rows generated by Hypothesis."""

from datetime import date, datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import AREA_NAME, SETTINGS, A, B, count_rows, create_df
from wellspark import Target, schemas
from wellspark.jobs.production import append_new_days
from wellspark.plans import configs, production, wells

# Each example triggers several Spark jobs, so use a few examples with many rows each.
few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def rows_strategy(**columns):
    nullable_columns = {
        name: strategy | st.none() for name, strategy in columns.items()
    }
    return st.lists(st.fixed_dictionaries(nullable_columns), min_size=40, max_size=80)


COMPLETION_KEYS = st.sampled_from(
    [well + suffix for well in (A, B) for suffix in (".01", ".02", ".99", "x")]
)
WORDS = st.sampled_from(["a", "A", "b", "", "NA"])
READINGS = rows_strategy(
    well_key=COMPLETION_KEYS,
    date_time=st.datetimes(datetime(2024, 1, 1), datetime(2024, 1, 11)),
    **dict.fromkeys(schemas.MEASURE_COLUMNS, st.integers(-9, 99).map(float)),
)


@few_examples
@given(
    rows_strategy(
        well_key=COMPLETION_KEYS,
        area_name=st.just(AREA_NAME),
        field_name=WORDS,
        well_name=WORDS,
    ),
    rows_strategy(well_key=COMPLETION_KEYS, property_code=WORDS, remarks=WORDS),
)
def test_master_has_one_row_per_well_regardless_of_input_order(
    spark, completions, attributes
):
    def build_master(transform, num_partitions):
        return wells.build_basic_master(
            create_df(spark, "completions", transform(completions)).repartition(
                num_partitions
            ),
            create_df(spark, "well_attributes", transform(attributes)).repartition(
                num_partitions
            ),
            [AREA_NAME],
        )

    row_counts = count_rows(build_master(list, 1))
    assert row_counts == count_rows(build_master(lambda rows: rows[::-1] * 2, 5))
    in_scope_keys = {
        row["well_key"][:12]
        for row in completions
        if row["well_key"] and row["area_name"]
    }
    assert sorted(row[0] for row in row_counts.elements()) == sorted(in_scope_keys)


@few_examples
@given(READINGS)
def test_aggregation_preserves_volume_totals(spark, rows):
    history = production.build_zero_filled_history(create_df(spark, "readings", rows))
    totals = history.agg(*map(F.sum, schemas.VOLUME_COLUMNS)).first()
    valid_rows = [row for row in rows if row["well_key"] and row["date_time"]]
    for name, total in zip(schemas.VOLUME_COLUMNS, totals):
        assert (total or 0) == sum(row[name] or 0 for row in valid_rows)


@few_examples
@given(READINGS, st.dates(date(2024, 1, 4), date(2024, 1, 10)))
def test_incremental_loads_match_full_reload_without_late_data(
    spark, rows, previous_run
):
    readings = create_df(spark, "readings", rows)
    history = Target.scratch(spark)["booked_history"]
    master = create_df(spark, "well_key string, property_code string", [(A, A), (B, B)])
    for run_settings in (SETTINGS.on(previous_run), SETTINGS):
        append_new_days(readings, master, history, run_settings)
    full_history = production.build_daily_history(
        readings, master, SETTINGS.last_settled_day
    )
    assert count_rows(history.read(), *full_history.columns) == count_rows(full_history)


@few_examples
@given(
    rows_strategy(
        well_key=COMPLETION_KEYS,
        date_time=st.dates().map(str) | st.text("0129-", max_size=10),
        config_name=WORDS,
        flow_path=st.sampled_from([*configs.FLOW_PATHS, "?"]),
        datum_md_depth=st.text("019.e-+ ", min_size=1, max_size=12),
    )
)
def test_each_request_is_either_accepted_or_rejected(spark, rows):
    temperatures = {"wellhead_temperature": "60", "sandface_temperature": "140"}
    request_rows = [
        {"request_id": request_id, **row, **temperatures}
        for request_id, row in enumerate(rows)
    ]
    requests = create_df(spark, "config_requests", request_rows)
    accepted = configs.parse_valid_requests(requests, SETTINGS.run_date)
    rejected = configs.rejected_requests(requests)
    assert count_rows(accepted, "request_id") + count_rows(
        rejected, "request_id"
    ) == count_rows(requests, "request_id")
    assert all(None not in row for row in count_rows(accepted))
