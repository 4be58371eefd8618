-- uses: ranked_completions
SELECT *
FROM readings
WHERE left(well_key, 12) IN (SELECT well FROM ranked_completions WHERE in_scope)
