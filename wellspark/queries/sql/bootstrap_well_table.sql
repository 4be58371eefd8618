-- uses: sampled_completions
SELECT * EXCLUDE (well, in_scope, completion_rank, place) REPLACE (well AS well_key)
FROM sampled_completions
QUALIFY row_number() OVER (PARTITION BY well ORDER BY completion_rank DESC NULLS LAST, place) = 1
