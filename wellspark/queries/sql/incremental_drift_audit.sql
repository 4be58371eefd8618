-- uses: production_incremental_load, production_full_reload
WITH f AS (
    SELECT well_key, date_time, [*COLUMNS('_volume$|_pressure$')] AS measures
    FROM production_full_reload
), i AS (
    SELECT well_key, date_time, [*COLUMNS('_volume$|_pressure$')] AS measures
    FROM production_incremental_load
)
SELECT well_key,
       date_time,
       CASE WHEN i.measures IS NULL THEN 'only_full'
            WHEN f.measures IS NULL THEN 'only_incremental'
            ELSE 'different' END AS drift,
       f.measures[1] AS full_gas,
       i.measures[1] AS incremental_gas
FROM f FULL JOIN i USING (well_key, date_time)
WHERE i.measures IS NULL OR f.measures IS NULL OR list_bool_or([
    (p[1] IS NULL) <> (p[2] IS NULL) OR abs(p[1] - p[2]) > 0.001
    FOR p IN list_zip(f.measures, i.measures)
])
