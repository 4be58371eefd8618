-- uses: production_full_reload, well_readings
SELECT h.*,
       CASE WHEN old_rows = 0 OR reading_day >= DATE '2022-11-30' THEN 'inserted'
            WHEN old_rows < all_rows THEN 'updated'
            ELSE 'kept' END AS change_kind
FROM production_full_reload h
JOIN (
    SELECT well_key, reading_day, count(*) AS all_rows,
           count(*) FILTER (posted_at < TIMESTAMP '2022-12-01') AS old_rows
    FROM well_readings
    GROUP BY ALL
) r ON r.well_key = h.well_key AND r.reading_day = h.date_time
