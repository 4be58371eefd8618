-- uses: well_readings
WITH days AS (
    SELECT well_key, reading_day, coalesce(sum(gas_production_volume), 0) AS gas
    FROM well_readings
    GROUP BY ALL
), starts AS (
    SELECT rtrim(full_key, ' ') AS completion_key, well_key, min(reading_day) AS start_day
    FROM well_readings
    GROUP BY ALL
)
SELECT completion_key,
       well_key,
       start_day,
       avg(gas) FILTER (reading_day BETWEEN start_day - 30 AND start_day - 1) AS gas_before,
       avg(gas) FILTER (reading_day BETWEEN start_day AND start_day + 29) AS gas_after,
       CASE WHEN gas_before > 0 THEN gas_after / gas_before END AS uplift
FROM starts JOIN days USING (well_key)
GROUP BY completion_key, well_key, start_day
HAVING min(reading_day) < start_day
