-- uses: answer_stations
SELECT response_id,
       api14,
       row_number() OVER (PARTITION BY response_id ORDER BY md, entry_no)::INTEGER AS station_no,
       md AS deviation_md,
       tvd AS deviation_tvd
FROM answer_stations
