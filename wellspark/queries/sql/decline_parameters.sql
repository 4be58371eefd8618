WITH lines AS (
    SELECT *,
           upper(rtrim(qualifier, ' ')) AS scenario,
           regexp_extract_all(expression_text, '[^ ]+') AS words
    FROM (SELECT DISTINCT * FROM decline_lines)
    WHERE well_key IS NOT NULL AND qualifier IS NOT NULL AND sequence_no IS NOT NULL
)
SELECT well_key AS propnum,
       scenario,
       sequence_no,
       keyword AS fluid,
       (
           SELECT CASE WHEN regexp_full_match(s.expression_text, '\d\d?/\d{4}')
                       THEN try_strptime(s.expression_text, '%m/%Y')::DATE END
           FROM lines s
           WHERE s.keyword = 'START' AND s.well_key = l.well_key AND s.scenario = l.scenario
             AND s.sequence_no < l.sequence_no
           ORDER BY s.sequence_no DESC, s.expression_text DESC NULLS LAST
           LIMIT 1
       ) AS start_date,
       words[1]::DOUBLE AS initial_rate,
       words[3] AS rate_unit,
       words[4]::DOUBLE AS duration_months,
       CASE WHEN words[6] = 'EXP' THEN 0 ELSE words[6][3:]::DOUBLE END AS b_factor,
       words[7]::DOUBLE AS decline_percent
FROM lines l
WHERE keyword IN ('GAS', 'OIL', 'WTR')
  AND regexp_full_match(
      array_to_string(words, ' '),
      '\d+(\.\d+)? X [^ ]+ \d+(\.\d+)? MOS (EXP|B/\d+(\.\d+)?) \d+(\.\d+)?'
  )
