-- uses: decline_import, forecast_export_ingest, well_master_basic
WITH incoming AS (
    SELECT m.well_key, section_name, sequence_no, qualifier, keyword, expression_text,
           file_name AS source_file
    FROM forecast_export_ingest e JOIN well_master_basic m ON m.api_fm = e.well_id
    WHERE qualifier IS NOT NULL
    QUALIFY file_name = max(file_name) OVER (PARTITION BY m.well_key, upper(qualifier))
)
SELECT * FROM incoming
UNION ALL
SELECT d.*, NULL
FROM decline_import d
ANTI JOIN incoming i
    ON i.well_key = d.well_key AND upper(i.qualifier) = upper(rtrim(d.qualifier, ' '))
