-- Readings that have a key and a time, under their well.
SELECT * REPLACE (left(well_key, 12) AS well_key),
       well_key AS full_key,
       date_time::DATE AS reading_day,
       date_trunc('month', date_time)::DATE AS month_start
FROM readings
WHERE well_key IS NOT NULL AND date_time IS NOT NULL
