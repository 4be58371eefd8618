-- The entries of every answer whose two depths are numbers.
-- uses: survey_answers
SELECT response_id,
       api14,
       is_latest,
       entry_no,
       json_extract(entry, '$.station_md_uscust')::DOUBLE AS md,
       json_extract(entry, '$.station_tvd_uscust')::DOUBLE AS tvd
FROM (
    SELECT response_id, api14, is_latest,
           unnest(elements) AS entry, generate_subscripts(elements, 1) AS entry_no
    FROM survey_answers
)
WHERE json_type(entry, '$.station_md_uscust') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(entry, '$.station_tvd_uscust') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
