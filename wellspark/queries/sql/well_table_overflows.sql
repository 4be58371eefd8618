-- uses: well_master_enriched
SELECT well_key, column_name, 'too long' AS problem, length(text)::INTEGER AS length, text
FROM well_master_enriched UNPIVOT (
    text FOR column_name IN (
        well_name, api_fm, province_state, field_name, pool_name, county_parrish, area_name,
        well_status, original_operator
    )
)
WHERE length(text) > 50
UNION ALL
SELECT well_key, 'primary_fluid', 'wrong type', length(primary_fluid)::INTEGER, primary_fluid
FROM well_master_enriched
WHERE primary_fluid IS NOT NULL AND try_cast(primary_fluid AS DOUBLE) IS NULL
