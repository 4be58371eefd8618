-- uses: well_master_basic, survey_answers
SELECT m.well_key,
       m.well_name,
       m.api_fm || '00' AS api14,
       CASE WHEN NOT regexp_full_match(coalesce(m.api_fm, ''), '\d+') THEN 'elements do not exist'
            WHEN a.http_status IS DISTINCT FROM 200 THEN 'fetch failed'
            WHEN a.elements IS NULL THEN 'elements do not exist'
            WHEN len(a.elements) = 0 THEN 'no data'
            ELSE 'loaded' END AS outcome,
       (CASE WHEN outcome = 'loaded' THEN len(a.elements) ELSE 0 END)::INTEGER AS entries
FROM well_master_basic m
LEFT JOIN survey_answers a ON a.api14 = m.api_fm || '00' AND a.is_latest
WHERE NOT contains(coalesce(m.field_name, ''), 'Storage')
