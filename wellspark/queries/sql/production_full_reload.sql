-- uses: well_readings, ranked_completions
SELECT well_key,
       reading_day::TIMESTAMP AS date_time,
       sum(COLUMNS('_volume$')),
       coalesce(max(tubing_pressure), 0) AS tubing_pressure,
       coalesce(max(casing_pressure), 0) AS casing_pressure
FROM well_readings
WHERE reading_day < DATE '2023-02-01'
  AND well_key IN (SELECT well FROM ranked_completions WHERE in_scope)
GROUP BY well_key, reading_day
