SELECT *, sum(reading_count) OVER (ORDER BY lag_days) / sum(reading_count) OVER () AS share_arrived
FROM (
    SELECT (posted_at::DATE - date_time::DATE)::INTEGER AS lag_days,
           count(*) AS reading_count,
           count(DISTINCT left(well_key, 12)) AS wells,
           coalesce(sum(gas_production_volume), 0) AS gas
    FROM readings
    WHERE date_time IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
)
