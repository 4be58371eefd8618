-- uses: field_readings
SELECT month_start,
       ['field', 'area', NULL, 'all'][grouping(area, field) + 1] AS total_level,
       area AS area_name,
       field AS field_name,
       count(DISTINCT well_key) AS wells,
       coalesce(sum(COLUMNS('_volume$')), 0)
FROM (
    SELECT *,
           CASE WHEN contains(field_name, 'Storage') THEN 'KENAI GAS STORAGE'
                ELSE upper(rtrim(area_name, ' ')) END AS area
    FROM field_readings
)
GROUP BY month_start, ROLLUP (area, field)
