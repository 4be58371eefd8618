-- Completions that have a key, with their well, their rank and whether their area is in scope.
SELECT * EXCLUDE (hundredths),
       CAST(CASE WHEN hundredths > 50 THEN 0 ELSE hundredths END AS INTEGER) AS completion_rank
FROM (
    SELECT *,
           left(well_key, 12) AS well,
           lower(rtrim(area_name, ' ')) IN ('cook inlet offshore - cio', 'kenai - ken') AS in_scope,
           CASE WHEN regexp_full_match(well_key[13:15], ' *[+-]?(\d+\.?\d*|\.\d+)([eE]\d)? *')
                THEN TRY_CAST(well_key[13:15] AS DECIMAL(14, 2)) * 100 END AS hundredths
    FROM completions
    WHERE well_key IS NOT NULL
)
