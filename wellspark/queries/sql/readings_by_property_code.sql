-- uses: code_claims
SELECT c.reading_key, r.* EXCLUDE (well_key), c.property_code, c.well_key
FROM readings r JOIN code_claims c ON c.reading_key = r.well_key
