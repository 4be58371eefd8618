-- uses: production_full_reload
SELECT date_trunc('month', date_time)::DATE AS month_start,
       count(*) AS history_rows,
       count(DISTINCT well_key) AS wells,
       sum(gas_production_volume) AS gas,
       sum(oil_production_volume) AS oil,
       sum(water_production_volume) AS water
FROM production_full_reload
GROUP BY ALL
