-- uses: well_readings, ranked_completions
SELECT w.well AS well_key,
       coalesce(max(r.reading_day), DATE '1900-01-01') AS mark,
       (DATE '2023-01-31' - mark)::INTEGER AS days_behind,
       mark + 2 <> DATE '2023-02-02' AS stale
FROM (SELECT DISTINCT well FROM ranked_completions) w
LEFT JOIN well_readings r ON r.well_key = w.well AND r.reading_day < DATE '2023-02-01'
GROUP BY w.well
