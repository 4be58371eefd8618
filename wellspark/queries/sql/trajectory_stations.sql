-- The stations of each latest answer, one per measured depth.
-- uses: answer_stations
SELECT api14, md, arg_min(tvd, entry_no) AS tvd
FROM answer_stations
WHERE is_latest
GROUP BY api14, md
