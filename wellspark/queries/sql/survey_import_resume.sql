-- uses: survey_import_outcomes, survey_import_stations
SELECT o.well_key,
       greatest(1, (
           SELECT count(*) FROM wellbore_configs c
           WHERE c.well_key = o.well_key AND wb_config_id = 1
       )) AS header_rows,
       count(s.station_no) AS station_rows,
       max(s.deviation_md) AS deepest_md
FROM survey_import_outcomes o
LEFT JOIN survey_import_stations s ON s.well_key = o.well_key
WHERE o.outcome = 'loaded'
GROUP BY o.well_key
