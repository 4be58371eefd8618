-- uses: trajectory_stations
WITH perforations AS (
    SELECT well_key, left(replace(wellhead_uwi, '-', ''), 12) || '00' AS api14,
           top_perf_md, bottom_perf_md
    FROM completions
), depths AS (
    SELECT d.api14,
           d.md,
           CASE WHEN a.md = d.md THEN a.tvd
                ELSE a.tvd + (b.tvd - a.tvd) * (d.md - a.md) / (b.md - a.md) END AS tvd
    FROM (SELECT DISTINCT api14, unnest([top_perf_md, bottom_perf_md]) AS md FROM perforations) d
    ASOF JOIN trajectory_stations a ON a.api14 = d.api14 AND a.md <= d.md
    ASOF JOIN trajectory_stations b ON b.api14 = d.api14 AND b.md >= d.md
)
SELECT p.*, t.tvd AS top_perf_tvd, b.tvd AS bottom_perf_tvd
FROM perforations p
LEFT JOIN depths t ON t.api14 = p.api14 AND t.md = p.top_perf_md
LEFT JOIN depths b ON b.api14 = p.api14 AND b.md = p.bottom_perf_md
