-- uses: well_readings
SELECT *,
       sum(gas) OVER so_far AS cumulative_gas,
       sum(oil) OVER so_far AS cumulative_oil,
       count(*) OVER recent::INTEGER AS window_days,
       avg(gas) OVER recent AS gas_30_day_mean
FROM (
    SELECT well_key,
           reading_day,
           coalesce(sum(gas_production_volume), 0) AS gas,
           coalesce(sum(oil_production_volume), 0) AS oil
    FROM well_readings
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY well_key ORDER BY reading_day),
       recent AS (PARTITION BY well_key ORDER BY reading_day RANGE INTERVAL 29 DAYS PRECEDING)
