SELECT link_name, key_value, count(*) AS row_count
FROM (
    SELECT 'reading_completion' AS link_name, well_key AS key_value
    FROM readings ANTI JOIN completions USING (well_key)
    UNION ALL
    SELECT 'attribute_completion', well_key
    FROM well_attributes ANTI JOIN completions USING (well_key)
    UNION ALL
    SELECT 'completion_attribute', well_key
    FROM completions ANTI JOIN well_attributes USING (well_key)
    UNION ALL
    SELECT 'completion_bottom', api
    FROM (SELECT left(replace(wellhead_uwi, '-', ''), 12) AS api FROM completions)
    ANTI JOIN bottom_holes USING (api)
    UNION ALL
    SELECT 'surface_bottom', api
    FROM surface_holes ANTI JOIN bottom_holes USING (api)
    UNION ALL
    SELECT 'line_property', well_key
    FROM decline_lines ANTI JOIN reserve_properties ON well_key = propnum
    UNION ALL
    SELECT 'config_well', w.well_key
    FROM wellbore_configs w ANTI JOIN completions c ON w.well_key = left(c.well_key, 12)
)
GROUP BY ALL
