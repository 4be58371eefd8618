-- uses: sampled_completions
SELECT * EXCLUDE (well, in_scope, completion_rank, place) FROM sampled_completions
