-- uses: survey_import_headers, config_intake_accepted
WITH earlier AS (
    SELECT *, 'stored' AS origin FROM wellbore_configs
    UNION ALL
    SELECT *, 'survey' FROM survey_import_headers
)
SELECT * FROM earlier
UNION ALL
SELECT * EXCLUDE (request_id) REPLACE (
           (
               coalesce((SELECT max(wb_config_id) FROM earlier WHERE well_key = r.well_key), 0)
               + row_number() OVER (PARTITION BY well_key ORDER BY request_id)
           )::DECIMAL(18, 0) AS wb_config_id
       ),
       'form'
FROM config_intake_accepted r
