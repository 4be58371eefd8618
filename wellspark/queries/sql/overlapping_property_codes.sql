-- uses: code_claims
SELECT c.*, count(*) OVER (PARTITION BY c.reading_key) AS claimants, r.reading_count, r.gas
FROM code_claims c
JOIN (
    SELECT well_key, count(*) AS reading_count, sum(gas_production_volume) AS gas
    FROM readings
    GROUP BY well_key
) r ON r.well_key = c.reading_key
QUALIFY claimants > 1
