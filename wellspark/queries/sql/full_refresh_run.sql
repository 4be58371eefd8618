-- uses: well_master_enriched, production_full_reload, decline_import
-- uses: config_union_batches, survey_import_stations
SELECT 'well_information' AS table_name, count(*) AS row_count FROM well_master_enriched
UNION ALL SELECT 'production_history', count(*) FROM production_full_reload
UNION ALL SELECT 'decline_analyses', count(*) FROM decline_import
UNION ALL SELECT 'cwb_config', count(*) FROM config_union_batches
UNION ALL SELECT 'cwb_config_details', count(*) FROM survey_import_stations
