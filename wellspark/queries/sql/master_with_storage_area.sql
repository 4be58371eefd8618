-- uses: well_master_basic
SELECT * REPLACE (if(field_name LIKE '%Storage%', 'Kenai Gas Storage', area_name) AS area_name)
FROM well_master_basic
