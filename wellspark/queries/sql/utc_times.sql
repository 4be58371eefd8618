-- Each local time in UTC. At a clock change the offset from before the change applies.
SELECT date_time,
       CASE WHEN timezone('America/Anchorage', timezone('UTC', late - INTERVAL 1 HOUR)) = date_time
            THEN late - INTERVAL 1 HOUR ELSE late END AS utc_time,
       strftime(utc_time, '%Y-%m-%dT%H:%M:%S.000Z') AS utc_text
FROM (
    SELECT date_time, timezone('UTC', timezone('America/Anchorage', date_time)) AS late
    FROM (SELECT date_time FROM readings UNION SELECT date_time FROM wellbore_configs)
)
