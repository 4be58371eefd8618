-- uses: well_readings
SELECT *,
       sum(gas) OVER well AS well_gas,
       count(*) OVER well AS reporting_completions,
       CASE WHEN well_gas > 0 THEN gas / well_gas END AS gas_share
FROM (
    SELECT rtrim(full_key, ' ') AS completion_key,
           month_start,
           well_key,
           coalesce(sum(gas_production_volume), 0) AS gas
    FROM well_readings
    GROUP BY ALL
)
WINDOW well AS (PARTITION BY well_key, month_start)
