SELECT well_key, left(replace(wellhead_uwi, '-', ''), 12) AS api_fm, state_name AS province_state,
       county_parrish, area_name, field_name, well_name
FROM completions
