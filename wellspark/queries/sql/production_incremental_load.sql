-- uses: booked_readings
WITH first_run AS (
    SELECT *
    FROM booked_readings
    WHERE posted_at < TIMESTAMP '2022-12-01' AND reading_day <= DATE '2022-11-29'
), second_run AS (
    SELECT b.*
    FROM booked_readings b
    LEFT JOIN (SELECT well_key, max(reading_day) AS mark FROM first_run GROUP BY ALL)
        USING (well_key)
    WHERE (mark IS NULL OR reading_day > mark) AND reading_day <= DATE '2023-01-31'
)
SELECT reading_day::TIMESTAMP AS date_time,
       well_key,
       property_code,
       sum(COLUMNS('_volume$')),
       coalesce(max(COLUMNS('_pressure$')), 0)
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
GROUP BY reading_day, well_key, property_code
