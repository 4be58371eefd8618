-- uses: well_master_enriched
SELECT DISTINCT well_key, well_name, api_fm, spud_date, api_fm || '00' AS api14
FROM well_master_enriched
WHERE area_name <> 'Kenai Gas Storage'
