WITH patterns AS (
    SELECT '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$' AS point,
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number
)
SELECT b.api AS api_fm,
       b.histoper AS original_operator,
       b.symcode AS primary_fluid,
       b.symcode AS well_status,
       b.fmattd AS pool_name,
       CASE WHEN regexp_full_match(b.elev_kb, number)
            THEN TRY_CAST(b.elev_kb AS DECIMAL(18, 0)) END AS kb_elevation,
       CASE WHEN regexp_full_match(b.td, number)
            THEN TRY_CAST(b.td AS DECIMAL(18, 0)) END AS total_depth_md,
       TRY_CAST(regexp_extract(b.spud_date, '^(\d{4}-\d\d-\d\d)($|[ T])', 1) AS DATE) AS spud_date,
       TRY_CAST(regexp_extract(b.shape, point, 1) AS DOUBLE) AS sandface_longitude,
       TRY_CAST(regexp_extract(b.shape, point, 2) AS DOUBLE) AS sandface_latitude,
       TRY_CAST(regexp_extract(s.shape, point, 1) AS DOUBLE) AS wellhead_longitude,
       TRY_CAST(regexp_extract(s.shape, point, 2) AS DOUBLE) AS wellhead_latitude
FROM patterns, bottom_holes b
LEFT JOIN surface_holes s ON s.api = b.api
WHERE contains(lower(b.state_name), 'ak')
