SELECT well_key,
       date_time AS valid_from,
       lead(date_time) OVER (PARTITION BY well_key ORDER BY date_time) AS valid_to,
       * EXCLUDE (well_key, date_time)
FROM (
    SELECT *
    FROM wellbore_configs
    WHERE well_key IS NOT NULL AND date_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY well_key, date_time
        ORDER BY wb_config_id DESC, config_name DESC, flow_path DESC, datum_md_depth DESC,
                 wellhead_temperature DESC, sandface_temperature DESC
    ) = 1
)
