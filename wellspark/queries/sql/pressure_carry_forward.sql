-- uses: daily_pressures
WITH calendar AS (
    SELECT well_key,
           unnest(generate_series(min(reading_day), max(reading_day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_pressures
    GROUP BY well_key
)
SELECT k.well_key,
       k.day AS reading_day,
       d.reading_day IS NOT NULL AS reported,
       t.tubing_pressure,
       (k.day - t.reading_day)::INTEGER AS tubing_age_days,
       c.casing_pressure,
       (k.day - c.reading_day)::INTEGER AS casing_age_days
FROM calendar k
LEFT JOIN daily_pressures d ON d.well_key = k.well_key AND d.reading_day = k.day
ASOF LEFT JOIN (SELECT * FROM daily_pressures WHERE tubing_pressure IS NOT NULL) t
    ON t.well_key = k.well_key AND t.reading_day <= k.day
ASOF LEFT JOIN (SELECT * FROM daily_pressures WHERE casing_pressure IS NOT NULL) c
    ON c.well_key = k.well_key AND c.reading_day <= k.day
