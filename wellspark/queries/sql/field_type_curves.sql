-- uses: field_readings
WITH months AS (
    SELECT field, well_key, month_start, sum(gas_production_volume) AS gas
    FROM field_readings
    GROUP BY ALL
    HAVING gas > 0
)
SELECT field AS field_name,
       date_diff('month', first_month, month_start)::INTEGER AS month_index,
       count(*) AS wells,
       avg(gas) AS mean_gas,
       quantile_cont(gas, 0.1) AS gas_q10,
       quantile_cont(gas, 0.5) AS gas_q50,
       quantile_cont(gas, 0.9) AS gas_q90
FROM (SELECT *, min(month_start) OVER (PARTITION BY well_key) AS first_month FROM months)
GROUP BY ALL
