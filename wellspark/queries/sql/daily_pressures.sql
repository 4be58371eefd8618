-- Each well day's highest pressures above 0.
-- uses: well_readings
SELECT well_key,
       reading_day,
       max(casing_pressure) FILTER (casing_pressure > 0) AS casing_pressure,
       max(tubing_pressure) FILTER (tubing_pressure > 0) AS tubing_pressure
FROM well_readings
GROUP BY well_key, reading_day
