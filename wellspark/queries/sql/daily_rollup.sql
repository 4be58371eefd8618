-- uses: well_readings
SELECT well_key,
       reading_day::TIMESTAMP AS date_time,
       sum(COLUMNS('_volume$')),
       max(COLUMNS('_pressure$'))
FROM well_readings
GROUP BY well_key, reading_day
