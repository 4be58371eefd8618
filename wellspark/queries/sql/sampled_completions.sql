-- uses: ranked_completions
SELECT *, row_number() OVER () AS place
FROM (
    SELECT *
    FROM ranked_completions
    WHERE contains(lower(area_name), 'kenai')
    ORDER BY ALL NULLS FIRST
    LIMIT 200
)
