SELECT well_key, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM readings
WHERE well_key IS NOT NULL
GROUP BY well_key
QUALIFY estimated_rows * 1000 >= total_rows
