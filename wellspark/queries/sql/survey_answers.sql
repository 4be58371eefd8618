-- Every answer with its list of entries, which is null unless the answer holds one.
SELECT response_id,
       api14,
       http_status,
       api14 IS NOT NULL AND response_id = max(response_id) OVER (PARTITION BY api14) AS is_latest,
       CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON), '$.elements') = 'ARRAY'
            THEN json_extract(TRY_CAST(body AS JSON), '$.elements[*]') END AS elements
FROM survey_responses
