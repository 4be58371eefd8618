-- uses: described_completions, ranked_completions
SELECT d.*
FROM described_completions d
JOIN (SELECT DISTINCT well_key, well, completion_rank FROM ranked_completions) USING (well_key)
QUALIFY row_number() OVER (
    PARTITION BY well
    ORDER BY completion_rank DESC NULLS LAST, lower(area_name) NULLS FIRST,
             lower(field_name) NULLS FIRST, well_key, api_fm NULLS FIRST,
             province_state NULLS FIRST, county_parrish NULLS FIRST, area_name NULLS FIRST,
             field_name NULLS FIRST, well_name NULLS FIRST
) = 1
