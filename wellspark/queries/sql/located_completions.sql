-- uses: described_completions, well_locations
SELECT *
FROM described_completions
LEFT JOIN (SELECT DISTINCT ON (api_fm) * FROM well_locations ORDER BY ALL NULLS LAST) USING (api_fm)
