-- uses: well_readings
WITH days AS (
    SELECT well_key,
           reading_day,
           max(greatest(0, *COLUMNS('_volume$'))) AS flow,
           max(tubing_pressure) AS tubing
    FROM well_readings
    GROUP BY well_key, reading_day
), runs AS (
    SELECT well_key,
           min(reading_day) AS start_day,
           max(reading_day) AS end_day,
           count(*)::INTEGER AS idle_days,
           max(tubing) AS max_tubing_pressure
    FROM (
        SELECT *, row_number() OVER (PARTITION BY well_key ORDER BY reading_day)::INTEGER AS n
        FROM days
        WHERE flow = 0
    )
    GROUP BY well_key, reading_day - n
)
SELECT r.*, d.reading_day IS NOT NULL AS resumed
FROM runs r
LEFT JOIN days d ON d.well_key = r.well_key AND d.reading_day = r.end_day + 1
