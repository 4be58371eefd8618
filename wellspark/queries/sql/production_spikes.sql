-- uses: well_readings
SELECT full_key AS well_key,
       date_time,
       gas_production_volume,
       median(gas_production_volume) OVER completion_month AS median_gas,
       count(*) OVER completion_month AS group_readings
FROM well_readings
WHERE gas_production_volume > 0
WINDOW completion_month AS (PARTITION BY full_key, month_start)
QUALIFY gas_production_volume > 10 * median_gas
