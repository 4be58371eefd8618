-- Every request with its three numbers as typed values, and its first failure if any.
SELECT *,
       CASE WHEN coalesce(config_name, '') = '' THEN 'name_missing'
            WHEN numbers[1] IS NULL THEN 'datum_md_depth'
            WHEN numbers[2] IS NULL THEN 'wellhead_temperature'
            WHEN numbers[3] IS NULL THEN 'sandface_temperature'
            WHEN length(config_name) > 20 THEN 'name_length'
            WHEN flow_path NOT IN ('Tubing', 'Annulus', 'Both', 'Casing') THEN 'flow_path'
            WHEN date_time IS NOT NULL
                 AND TRY_CAST(regexp_extract(date_time, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
                 THEN 'date_time'
            WHEN well_key IS NULL THEN 'well_key' END AS reject_reason
FROM (
    SELECT *,
           [
               CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN TRY_CAST(text AS DECIMAL(18, 0)) END
               FOR text IN [datum_md_depth, wellhead_temperature, sandface_temperature]
           ] AS numbers
    FROM config_requests
)
