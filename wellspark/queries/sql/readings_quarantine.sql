SELECT *
FROM (
    SELECT *,
           CASE WHEN well_key IS NULL THEN 'no_key'
                WHEN date_time IS NULL THEN 'no_time'
                WHEN NOT EXISTS (SELECT 1 FROM completions c WHERE c.well_key = r.well_key)
                     THEN 'unknown_completion'
                WHEN coalesce(gas_production_volume, oil_production_volume, water_production_volume,
                              water_injection_volume, gas_injection_volume,
                              gas_lift_injection_volume, tubing_pressure,
                              casing_pressure) IS NULL THEN 'no_measures'
                WHEN least(gas_production_volume, oil_production_volume, water_production_volume,
                           water_injection_volume, gas_injection_volume,
                           gas_lift_injection_volume) < 0 THEN 'negative_volume'
                WHEN least(tubing_pressure, casing_pressure) < 0 THEN 'negative_pressure'
           END AS reason
    FROM readings r
)
WHERE reason IS NOT NULL
