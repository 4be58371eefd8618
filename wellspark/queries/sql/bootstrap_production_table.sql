-- uses: sampled_completions
SELECT * EXCLUDE (posted_at) REPLACE (left(well_key, 12) AS well_key, date_time::DATE AS date_time)
FROM readings
WHERE readings.well_key IN (SELECT well_key FROM sampled_completions)
