-- uses: survey_import_outcomes, well_master_enriched
SELECT well_key,
       1::DECIMAL(18, 0) AS wb_config_id,
       coalesce(spud_date, DATE '2023-02-02')::TIMESTAMP AS date_time,
       'Initial' AS config_name,
       NULL::DECIMAL(18, 0) AS flow_path,
       NULL::DECIMAL(18, 0) AS datum_md_depth,
       NULL::DECIMAL(18, 0) AS wellhead_temperature,
       NULL::DECIMAL(18, 0) AS sandface_temperature
FROM survey_import_outcomes
JOIN well_master_enriched USING (well_key)
ANTI JOIN (SELECT well_key FROM wellbore_configs WHERE wb_config_id = 1) USING (well_key)
WHERE outcome = 'loaded'
