-- The usable points of both kinds of hole.
SELECT DISTINCT kind, api, longitude, latitude
FROM (
    SELECT kind,
           api,
           regexp_extract(
               shape, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']
           ) AS p,
           TRY_CAST(p['x'] AS DOUBLE) AS longitude,
           TRY_CAST(p['y'] AS DOUBLE) AS latitude
    FROM (
        SELECT 'bottom' AS kind, api, shape FROM bottom_holes
        UNION ALL
        SELECT 'surface', api, shape FROM surface_holes
    )
)
WHERE api IS NOT NULL
  AND abs(longitude) <= 180 AND abs(latitude) <= 90
  AND NOT (longitude = 0 AND latitude = 0)
