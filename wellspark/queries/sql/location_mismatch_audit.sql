-- uses: hole_points
WITH wellheads AS (
    SELECT DISTINCT well_key, left(replace(wellhead_uwi, '-', ''), 12) AS api_fm,
           wellhead_latitude, wellhead_longitude
    FROM completions
), measured AS (
    SELECT w.*,
           abs(wellhead_latitude) <= 90 AND abs(wellhead_longitude) <= 180
               AND NOT (wellhead_latitude = 0 AND wellhead_longitude = 0) AS usable,
           (
               SELECT min(2 * 6371000 * asin(least(1, sqrt(abs(
                   pow(sin(radians(latitude - wellhead_latitude) / 2), 2)
                   + cos(radians(wellhead_latitude)) * cos(radians(latitude))
                     * pow(sin(radians(longitude - wellhead_longitude) / 2), 2)
               )))))
               FROM hole_points
               WHERE kind = 'surface' AND api = w.api_fm
           ) AS nearest_m
    FROM wellheads w
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT * EXCLUDE (usable, nearest_m),
       CASE WHEN NOT usable THEN 'bad_position'
            WHEN nearest_m IS NULL THEN 'no_map_point'
            ELSE 'far' END AS finding,
       CASE WHEN usable THEN nearest_m END AS distance_m
FROM measured
WHERE NOT usable OR nearest_m IS NULL OR nearest_m > 50
