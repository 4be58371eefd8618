-- Metres between nearby holes of one kind, each at its least point and each with itself.
-- uses: hole_points
WITH holes AS (
    SELECT *
    FROM hole_points
    QUALIFY row_number() OVER (PARTITION BY kind, api ORDER BY longitude, latitude) = 1
)
SELECT a.*,
       b.api AS other,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_m
FROM holes a
JOIN holes b ON a.kind = b.kind AND b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
