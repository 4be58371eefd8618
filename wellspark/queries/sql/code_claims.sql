-- Every well with every reading key that starts with its property code.
-- uses: well_master_basic
SELECT k.well_key AS reading_key, m.well_key, m.property_code
FROM (SELECT DISTINCT well_key FROM readings) k
JOIN well_master_basic m ON m.property_code <> '' AND starts_with(k.well_key, m.property_code)
