-- uses: decline_parameters, well_readings
WITH curves AS (
    SELECT *
    FROM decline_parameters
    WHERE fluid = 'GAS' AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY propnum, scenario
        ORDER BY sequence_no, initial_rate, duration_months, b_factor, decline_percent
    ) = 1
), months AS (
    SELECT *,
           (start_date + to_months(k::INTEGER))::DATE AS month_start,
           decline_percent / 100 * (k + 0.5) / 12 AS x
    FROM (
        SELECT *, unnest(range(date_diff('month', start_date, DATE '2023-02-01'))) AS k FROM curves
    )
    WHERE k < duration_months
), forecasts AS (
    SELECT well_key,
           scenario,
           month_start,
           sum(
               day(last_day(month_start)) * initial_rate
               * CASE WHEN b_factor = 0 THEN exp(-x) ELSE pow(1 + b_factor * x, -1 / b_factor) END
           ) AS forecast_gas
    FROM months
    JOIN (SELECT DISTINCT propnum, left(property_code, 12) AS well_key FROM reserve_properties)
        USING (propnum)
    WHERE well_key IS NOT NULL
    GROUP BY ALL
)
SELECT *, actual_gas / nullif(forecast_gas, 0) AS attainment
FROM forecasts
LEFT JOIN (
    SELECT well_key, month_start, sum(gas_production_volume) AS actual_gas
    FROM well_readings
    GROUP BY ALL
) USING (well_key, month_start)
