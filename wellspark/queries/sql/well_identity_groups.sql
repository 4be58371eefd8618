-- uses: ranked_completions
WITH RECURSIVE apis AS (
    SELECT DISTINCT well, left(replace(wellhead_uwi, '-', ''), 12) AS api FROM ranked_completions
), codes AS (
    SELECT left(well_key, 12) AS well, left(property_code, 12) AS other
    FROM well_attributes
    WHERE well IN (SELECT well FROM apis) AND other IN (SELECT well FROM apis)
), links AS (
    SELECT a.well, b.well AS other
    FROM apis a JOIN apis b USING (api)
    WHERE regexp_full_match(api, '\d{12}')
    UNION SELECT well, other FROM codes
    UNION SELECT other, well FROM codes
), chains AS (
    SELECT well, well AS other FROM apis
    UNION
    SELECT c.well, l.other FROM chains c JOIN links l ON l.well = c.other
)
SELECT well AS well_key, min(other) AS group_key, count(*) AS group_size FROM chains GROUP BY well
