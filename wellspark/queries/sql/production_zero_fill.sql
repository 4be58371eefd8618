-- uses: well_readings
SELECT well_key,
       reading_day AS date_time,
       coalesce(sum(COLUMNS('_volume$')), 0),
       max(COLUMNS('_pressure$'))
FROM well_readings
GROUP BY well_key, reading_day
