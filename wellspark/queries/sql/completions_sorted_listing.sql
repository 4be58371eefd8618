SELECT row_number() OVER (
           ORDER BY lower(area_name) NULLS FIRST, lower(field_name) NULLS FIRST,
                    well_key NULLS FIRST, well_name NULLS FIRST,
                    area_name NULLS FIRST, field_name NULLS FIRST
       ) AS list_position,
       area_name, field_name, well_key, well_name
FROM completions
