-- uses: trajectory_stations
SELECT *,
       degrees(acos(greatest(-1, least(1, tvd_change / (to_md - from_md))))) AS inclination_degrees,
       abs(tvd_change) - (to_md - from_md) > 0.5 AS impossible
FROM (
    SELECT api14,
           row_number() OVER down::INTEGER AS interval_no,
           md AS from_md,
           lead(md) OVER down AS to_md,
           lead(tvd) OVER down - tvd AS tvd_change
    FROM trajectory_stations
    WINDOW down AS (PARTITION BY api14 ORDER BY md)
)
WHERE to_md IS NOT NULL
