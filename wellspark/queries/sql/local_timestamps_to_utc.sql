-- uses: utc_times
SELECT well_key, date_time, utc_time, utc_text FROM readings LEFT JOIN utc_times USING (date_time)
