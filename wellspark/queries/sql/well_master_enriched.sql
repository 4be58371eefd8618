-- uses: well_master_basic, well_locations
SELECT m.* REPLACE (
           CASE WHEN contains(m.field_name, 'Storage') THEN 'Kenai Gas Storage'
                ELSE m.area_name END AS area_name
       ),
       l.* EXCLUDE (api_fm)
FROM well_master_basic m
LEFT JOIN well_locations l ON l.api_fm = m.api_fm
QUALIFY row_number() OVER (
    PARTITION BY m.well_key
    ORDER BY original_operator, primary_fluid, well_status, pool_name, kb_elevation,
             total_depth_md, spud_date, sandface_longitude, sandface_latitude,
             wellhead_longitude, wellhead_latitude
) = 1
