-- uses: hole_distances
WITH RECURSIVE links AS (
    SELECT * FROM hole_distances WHERE kind = 'surface' AND distance_m <= 30
), chains AS (
    SELECT api, other FROM links
    UNION
    SELECT c.api, l.other FROM chains c JOIN links l ON l.api = c.other
)
SELECT api,
       pad_api,
       count(*) OVER pad AS pad_wells,
       avg(longitude) OVER pad AS pad_longitude,
       avg(latitude) OVER pad AS pad_latitude
FROM (SELECT api, min(other) AS pad_api FROM chains GROUP BY api)
JOIN (SELECT DISTINCT api, longitude, latitude FROM links) USING (api)
WINDOW pad AS (PARTITION BY pad_api)
