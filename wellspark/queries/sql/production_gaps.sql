-- uses: well_readings
SELECT well_key,
       reading_day + 1 AS gap_start,
       lead(reading_day) OVER (PARTITION BY well_key ORDER BY reading_day) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS missing_days
FROM (SELECT DISTINCT well_key, reading_day FROM well_readings)
QUALIFY missing_days > 0
