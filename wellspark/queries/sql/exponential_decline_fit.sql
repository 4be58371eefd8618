-- uses: well_readings
WITH days AS (
    SELECT well_key,
           sum(gas_production_volume) AS gas,
           min(reading_day) OVER (PARTITION BY well_key) AS first_day,
           (reading_day - first_day) / 365.25 AS t
    FROM well_readings
    GROUP BY well_key, reading_day
    HAVING gas > 0
)
SELECT well_key,
       first_day,
       count(*)::INTEGER AS flowing_days,
       exp(regr_intercept(ln(gas), t)) AS initial_rate,
       -regr_slope(ln(gas), t) AS yearly_decline,
       initial_rate * exp(-yearly_decline * max(t)) AS last_fitted_rate
FROM days
GROUP BY well_key, first_day
HAVING count(*) >= 30
