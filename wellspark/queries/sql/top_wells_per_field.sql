-- uses: field_readings
SELECT field AS field_name,
       production_year,
       row_number() OVER (
           PARTITION BY field, production_year ORDER BY gas DESC, well_key
       )::INTEGER AS place,
       well_key,
       well_name,
       gas,
       gas / sum(gas) OVER (PARTITION BY field, production_year) AS field_share
FROM (
    SELECT field, year(date_time)::INTEGER AS production_year, well_key, well_name,
           sum(gas_production_volume) AS gas
    FROM field_readings
    GROUP BY ALL
)
WHERE gas > 0
QUALIFY place <= 5
