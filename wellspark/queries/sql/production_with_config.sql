-- uses: config_validity_periods
SELECT r.well_key, r.date_time, r.gas_production_volume, r.tubing_pressure, r.casing_pressure,
       c.valid_from AS config_time, c.wb_config_id, c.flow_path, c.datum_md_depth
FROM readings r
ASOF LEFT JOIN config_validity_periods c
    ON c.well_key = left(r.well_key, 12) AND c.valid_from <= r.date_time
