-- uses: utc_times
WITH documents AS (
    SELECT well_key,
           to_json({
               well_key: well_key,
               configs: list(
                   {id: wb_config_id::BIGINT, date: utc_text, name: config_name,
                    flow_path: flow_path::BIGINT}
                   ORDER BY wb_config_id NULLS FIRST, date_time NULLS FIRST,
                            config_name NULLS FIRST, flow_path NULLS FIRST
               )
           })::VARCHAR AS text
    FROM wellbore_configs LEFT JOIN utc_times USING (date_time)
    WHERE well_key IS NOT NULL
    GROUP BY well_key
)
SELECT well_key,
       array_to_string([
           CASE WHEN unicode(c) < 128 THEN c
                WHEN unicode(c) < 65536 THEN printf('\u%04X', unicode(c))
                ELSE printf('\u%04X\u%04X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
           END
           FOR c IN regexp_extract_all(text, '(?s).')
       ], '') AS document
FROM documents
