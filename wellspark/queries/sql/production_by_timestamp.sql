-- uses: well_readings
SELECT well_key,
       date_time,
       row_number() OVER (PARTITION BY well_key ORDER BY date_time) AS row_no,
       sum(COLUMNS('_volume$')),
       coalesce(max(tubing_pressure), 0) AS tubing_pressure,
       coalesce(max(casing_pressure), 0) AS casing_pressure
FROM well_readings
WHERE reading_day < DATE '2023-02-01'
GROUP BY well_key, date_time
