SELECT *,
       count(*) OVER reading AS versions,
       count(DISTINCT [*COLUMNS('_volume$|_pressure$')]) OVER reading > 1 AS restated
FROM readings
WHERE well_key IS NOT NULL AND date_time IS NOT NULL
WINDOW reading AS (PARTITION BY well_key, date_time)
QUALIFY row_number() OVER (
    PARTITION BY well_key, date_time
    ORDER BY posted_at DESC, gas_production_volume DESC, oil_production_volume DESC,
             water_production_volume DESC, water_injection_volume DESC, gas_injection_volume DESC,
             gas_lift_injection_volume DESC, tubing_pressure DESC, casing_pressure DESC
) = 1
