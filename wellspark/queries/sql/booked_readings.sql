-- Every reading under each well that claims it.
-- uses: code_claims
SELECT r.* REPLACE (c.well_key AS well_key), c.property_code, r.date_time::DATE AS reading_day
FROM readings r JOIN code_claims c ON c.reading_key = r.well_key
WHERE r.date_time::DATE > DATE '1900-01-01'
