-- uses: ranked_completions
SELECT well_key, wellhead_uwi, well, completion_rank,
       left(replace(wellhead_uwi, '-', ''), 12) AS api_fm
FROM completions
LEFT JOIN (SELECT DISTINCT well_key, well, completion_rank FROM ranked_completions) USING (well_key)
