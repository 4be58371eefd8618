-- uses: survey_import_outcomes, answer_stations
SELECT well_key,
       row_number() OVER (PARTITION BY well_key ORDER BY md, entry_no)::INTEGER AS station_no,
       4 AS data_group_type,
       md AS deviation_md,
       tvd AS deviation_tvd,
       1 AS section_type,
       1::DECIMAL(18, 0) AS wb_config_id
FROM survey_import_outcomes JOIN answer_stations USING (api14)
WHERE outcome = 'loaded' AND is_latest
