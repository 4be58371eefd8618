"""Declared schemas of the source and target tables.

Identifiers are always strings: a numeric type would drop their leading zeros. Every column is
nullable, because the source systems enforce no constraints.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DECIMAL_18_0 = DecimalType(18, 0)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

GAS = "gas_production_volume"
OIL = "oil_production_volume"
WATER = "water_production_volume"
GAS_INJECTION = "gas_injection_volume"

# Volumes are additive across completions and time; pressures are not.
VOLUME_COLUMNS = (
    GAS,
    OIL,
    WATER,
    "water_injection_volume",
    GAS_INJECTION,
    "gas_lift_injection_volume",
)
PRESSURE_COLUMNS = ("tubing_pressure", "casing_pressure")
MEASURE_COLUMNS = VOLUME_COLUMNS + PRESSURE_COLUMNS

CONFIG_NUMERIC_COLUMNS = (
    "datum_md_depth",
    "wellhead_temperature",
    "sandface_temperature",
)

# Maximum string column lengths in the forecasting database's well and configuration tables.
WELL_TEXT_WIDTH = 50
CONFIG_TEXT_WIDTH = 255


def get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == STRING]


def _table(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


COMPLETIONS = _table(
    well_key=STRING,
    wellhead_uwi=STRING,
    api_fm=STRING,
    area_name=STRING,
    field_name=STRING,
    well_name=STRING,
    wellhead_latitude=DOUBLE,
    wellhead_longitude=DOUBLE,
    sandface_latitude=DOUBLE,
    sandface_longitude=DOUBLE,
    reservoir_name=STRING,
    operator_name=STRING,
    top_perf_md=DOUBLE,
    bottom_perf_md=DOUBLE,
    state_name=STRING,
    county_parrish=STRING,
)
READINGS = _table(
    well_key=STRING,
    date_time=TIMESTAMP_NTZ,
    **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
    posted_at=TIMESTAMP_NTZ,
)
WELL_ATTRIBUTES = _table(
    well_key=STRING,
    property_code=STRING,
    primaryfluid=STRING,
    sub_layer=STRING,
    remarks=STRING,
)
BOTTOM_HOLES = _table(
    api=STRING,
    state_name=STRING,
    histoper=STRING,
    symcode=STRING,
    fmattd=STRING,
    elev_kb=STRING,
    td=STRING,
    spud_date=STRING,
    shape=STRING,
)
SURFACE_HOLES = _table(api=STRING, shape=STRING)
RESERVE_PROPERTIES = _table(
    propnum=STRING, property_code=STRING, area=STRING, rsv_cat=STRING
)
DECLINE_LINES = _table(
    well_key=STRING,
    section_name=STRING,
    sequence_no=INT,
    qualifier=STRING,
    keyword=STRING,
    expression_text=STRING,
)
FORECAST_EXPORTS = _table(file_name=STRING, file_text=STRING)
SURVEY_RESPONSES = _table(
    response_id=LONG, api14=STRING, http_status=INT, fetched_at=STRING, body=STRING
)
WELLBORE_CONFIGS = _table(
    well_key=STRING,
    wb_config_id=DECIMAL_18_0,
    date_time=TIMESTAMP_NTZ,
    config_name=STRING,
    flow_path=DECIMAL_18_0,
    **dict.fromkeys(CONFIG_NUMERIC_COLUMNS, DECIMAL_18_0),
)
CONFIG_REQUESTS = _table(
    request_id=LONG,
    well_key=STRING,
    date_time=STRING,
    config_name=STRING,
    flow_path=STRING,
    **dict.fromkeys(CONFIG_NUMERIC_COLUMNS, STRING),
)

INPUT_SCHEMAS = {
    "completions": COMPLETIONS,
    "readings": READINGS,
    "well_attributes": WELL_ATTRIBUTES,
    "bottom_holes": BOTTOM_HOLES,
    "surface_holes": SURFACE_HOLES,
    "reserve_properties": RESERVE_PROPERTIES,
    "decline_lines": DECLINE_LINES,
    "forecast_exports": FORECAST_EXPORTS,
    "survey_responses": SURVEY_RESPONSES,
    "wellbore_configs": WELLBORE_CONFIGS,
    "config_requests": CONFIG_REQUESTS,
}

BASIC_MASTER = _table(
    well_key=STRING,
    api_fm=STRING,
    province_state=STRING,
    county_parrish=STRING,
    area_name=STRING,
    field_name=STRING,
    well_name=STRING,
    property_code=STRING,
    primaryfluid=STRING,
    sub_layer=STRING,
    remarks=STRING,
)
ENRICHED_MASTER = _table(
    *BASIC_MASTER,
    original_operator=STRING,
    primary_fluid=STRING,
    well_status=STRING,
    pool_name=STRING,
    kb_elevation=DECIMAL_18_0,
    total_depth_md=DECIMAL_18_0,
    spud_date=DATE,
    sandface_longitude=DOUBLE,
    sandface_latitude=DOUBLE,
    wellhead_longitude=DOUBLE,
    wellhead_latitude=DOUBLE,
)
SAMPLE_HISTORY = _table(
    well_key=STRING, date_time=DATE, **dict.fromkeys(MEASURE_COLUMNS, DOUBLE)
)
DAILY_HISTORY = _table(
    well_key=STRING, date_time=TIMESTAMP_NTZ, **dict.fromkeys(MEASURE_COLUMNS, DOUBLE)
)
PROPERTY_HISTORY = _table(
    date_time=TIMESTAMP_NTZ,
    well_key=STRING,
    property_code=STRING,
    **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
)
CONFIG_DETAILS = _table(
    well_key=STRING,
    station_no=INT,
    data_group_type=INT,
    deviation_md=DOUBLE,
    deviation_tvd=DOUBLE,
    section_type=INT,
    wb_config_id=DECIMAL_18_0,
)
ACCEPTED_REQUESTS = _table(StructField("request_id", LONG), *WELLBORE_CONFIGS)

# The 65 columns of the forecasting database's well table, in table order.
WELL_INFORMATION = _table(
    well_key=STRING,
    well_name=STRING,
    wellhead_latitude=DOUBLE,
    wellhead_longitude=DOUBLE,
    sandface_latitude=DOUBLE,
    sandface_longitude=DOUBLE,
    sandface_dls=STRING,
    sandface_nts=STRING,
    api_fm=STRING,
    country=STRING,
    province_state=STRING,
    field_name=STRING,
    field_code=DOUBLE,
    pool_name=STRING,
    pool_code=DOUBLE,
    formation_name=STRING,
    formation_code=DOUBLE,
    county_parrish=STRING,
    area_name=STRING,
    nad=STRING,
    kb_elevation=DOUBLE,
    ground_elevation=DOUBLE,
    casing_flange_elevation=DOUBLE,
    well_status=STRING,
    entity_no=STRING,
    primary_fluid=DOUBLE,
    current_status=DOUBLE,
    status_date=TIMESTAMP_NTZ,
    unit=STRING,
    unit_code=STRING,
    num_of_fracs=DOUBLE,
    well_alias=STRING,
    basin=STRING,
    basin_code=STRING,
    battery=STRING,
    battery_code=STRING,
    bottom_perforation_md=DOUBLE,
    bottom_perforation_tvd=DOUBLE,
    district=STRING,
    entity_location=STRING,
    gas_gatherer=STRING,
    lateral_code=STRING,
    lateral_name=STRING,
    license_date=TIMESTAMP_NTZ,
    meter_number=STRING,
    oil_condensate_gatherer=STRING,
    onshore_offshore=DOUBLE,
    original_operator=STRING,
    original_operator_code=STRING,
    plant_code=STRING,
    plant_name=STRING,
    plant_type=STRING,
    plant_type_description=STRING,
    plugback_depth_md=DOUBLE,
    plugback_depth_tvd=DOUBLE,
    rig_release_date=TIMESTAMP_NTZ,
    spud_date=TIMESTAMP_NTZ,
    top_perforation_md=DOUBLE,
    top_perforation_tvd=DOUBLE,
    total_depth_md=DOUBLE,
    total_depth_tvd=DOUBLE,
    well_type=DOUBLE,
    user_specified_custom_attr_1=DOUBLE,
    user_specified_custom_attr_2=DOUBLE,
    user_specified_custom_attr_n=DOUBLE,
)
