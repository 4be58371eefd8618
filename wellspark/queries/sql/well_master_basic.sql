-- uses: ranked_completions
SELECT c.well AS well_key,
       left(replace(c.wellhead_uwi, '-', ''), 12) AS api_fm,
       c.state_name AS province_state,
       c.county_parrish, c.area_name, c.field_name, c.well_name,
       a.property_code, a.primaryfluid, a.sub_layer, a.remarks
FROM ranked_completions c
LEFT JOIN (SELECT nullif(COLUMNS(*), 'NA') FROM well_attributes) a ON a.well_key = c.well_key
WHERE c.in_scope
QUALIFY row_number() OVER (
    PARTITION BY c.well
    ORDER BY c.completion_rank DESC NULLS LAST,
             lower(c.area_name) NULLS FIRST, lower(c.field_name) NULLS FIRST, c.well_key,
             left(replace(c.wellhead_uwi, '-', ''), 12) NULLS FIRST, c.state_name NULLS FIRST,
             c.county_parrish NULLS FIRST, c.area_name NULLS FIRST, c.field_name NULLS FIRST,
             c.well_name NULLS FIRST, a.property_code NULLS FIRST, a.primaryfluid NULLS FIRST,
             a.sub_layer NULLS FIRST, a.remarks NULLS FIRST
) = 1
