-- uses: well_master_enriched, production_full_reload, decline_import
-- uses: config_union_batches, survey_import_stations
WITH held AS (
    SELECT well_key, 'master' AS part FROM well_master_enriched
    UNION ALL BY NAME SELECT well_key, 'history' AS part, date_time FROM production_full_reload
    UNION ALL BY NAME SELECT well_key, 'forecast' AS part, qualifier FROM decline_import
    UNION ALL BY NAME SELECT well_key, 'config' AS part FROM config_union_batches
    UNION ALL BY NAME SELECT well_key, 'survey' AS part FROM survey_import_stations
)
SELECT well_key,
       bool_or(part = 'master') AS in_master,
       count(*) FILTER (part = 'history') AS history_days,
       max(date_time)::DATE AS last_day,
       count(DISTINCT upper(rtrim(qualifier, ' '))) AS scenarios,
       count(*) FILTER (part = 'config') AS config_rows,
       count(*) FILTER (part = 'survey') AS station_rows,
       nullif(concat_ws(',',
           CASE WHEN NOT in_master THEN 'master' END,
           CASE WHEN history_days = 0 THEN 'history' END,
           CASE WHEN scenarios = 0 THEN 'forecast' END,
           CASE WHEN config_rows = 0 THEN 'config' END,
           CASE WHEN station_rows = 0 THEN 'survey' END
       ), '') AS missing_parts
FROM held
GROUP BY well_key
