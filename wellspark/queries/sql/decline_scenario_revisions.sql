-- uses: decline_parameters
WITH reviews AS (
    SELECT propnum,
           scenario,
           make_date(2000 + scenario[5:6]::INTEGER, scenario[3:4]::INTEGER, 1) AS review_date,
           initial_rate,
           decline_percent
    FROM decline_parameters
    WHERE fluid = 'GAS' AND regexp_full_match(scenario, 'NS(0[1-9]|1[0-2])\d\d')
    QUALIFY row_number() OVER (
        PARTITION BY propnum, scenario ORDER BY sequence_no, initial_rate, decline_percent
    ) = 1
)
SELECT *,
       lag(scenario) OVER in_time AS previous_scenario,
       lag(initial_rate) OVER in_time AS previous_rate,
       lag(decline_percent) OVER in_time AS previous_decline_percent,
       initial_rate / nullif(previous_rate, 0) AS rate_ratio
FROM reviews
WINDOW in_time AS (PARTITION BY propnum ORDER BY review_date)
