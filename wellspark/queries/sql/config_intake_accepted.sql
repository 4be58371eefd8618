-- uses: checked_requests
SELECT request_id,
       well_key,
       (
           coalesce((SELECT max(wb_config_id) FROM wellbore_configs WHERE well_key = r.well_key), 0)
           + row_number() OVER (PARTITION BY well_key ORDER BY request_id)
       )::DECIMAL(18, 0) AS wb_config_id,
       coalesce(date_time, '2023-02-02')::TIMESTAMP AS date_time,
       config_name,
       (
           CASE flow_path WHEN 'Annulus' THEN 1 WHEN 'Both' THEN 2 WHEN 'Casing' THEN 3 ELSE 0 END
       )::DECIMAL(18, 0) AS flow_path,
       numbers[1] AS datum_md_depth,
       numbers[2] AS wellhead_temperature,
       numbers[3] AS sandface_temperature
FROM checked_requests r
WHERE reject_reason IS NULL
