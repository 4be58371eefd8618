-- Readings of the master's wells, with the well's area and field.
-- uses: well_readings, well_master_basic
SELECT r.*, m.area_name, m.field_name, m.well_name, upper(rtrim(m.field_name, ' ')) AS field
FROM well_readings r JOIN well_master_basic m USING (well_key)
