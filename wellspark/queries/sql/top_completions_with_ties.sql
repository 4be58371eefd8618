-- uses: ranked_completions
SELECT *, count(*) OVER (PARTITION BY well_key) AS tied_rows
FROM (
    SELECT well AS well_key, well_key AS completion_key, completion_rank, well_name
    FROM ranked_completions
    QUALIFY rank() OVER (PARTITION BY well ORDER BY completion_rank DESC NULLS LAST) = 1
)
