WITH parts AS (
    SELECT response_id,
           fetched_at,
           regexp_extract(
               fetched_at,
               '^(\d{4}-\d\d-\d\d)(?:T([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?)?'
               || '(?:Z|([+-])(\d\d)(?::([0-5]\d)(?::([0-5]\d))?)?)?)?$',
               ['day', 'h', 'm', 's', 'sign', 'oh', 'om', 'os']
           ) AS p
    FROM survey_responses
), seconds AS (
    SELECT *,
           TRY_CAST(p.day AS DATE)::TIMESTAMP AS midnight,
           ('0' || p.h)::INT * 3600 + ('0' || p.m)::INT * 60 + ('0' || p.s)::INT AS clock,
           ('0' || p.oh)::INT * 3600 + ('0' || p.om)::INT * 60 + ('0' || p.os)::INT AS shift
    FROM parts
)
SELECT response_id,
       fetched_at,
       CASE WHEN p.h = '' THEN midnight
            WHEN shift <= 18 * 3600 THEN timezone(
                'America/Anchorage',
                timezone('UTC', midnight + to_seconds(clock + if(p.sign = '-', shift, -shift)))
            ) END AS local_time
FROM seconds
