SELECT well_key,
       api_fm,
       CASE WHEN number = floor(number) AND number BETWEEN 0 AND 999999999999
            THEN lpad(number::BIGINT::VARCHAR, 12, '0') END AS api_digits,
       left(replace(wellhead_uwi, '-', ''), 12) AS uwi_api,
       api_digits = uwi_api AS agrees
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(api_fm, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(api_fm AS DECIMAL(38, 18)) END AS number
    FROM completions
)
