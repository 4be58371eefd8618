WITH fitting AS (
    SELECT *,
           row_number() OVER script AS place,
           section_name IS DISTINCT FROM lag(section_name) OVER script AS opens_section
    FROM decline_lines
    WHERE COLUMNS(*) IS NOT NULL
      AND NOT regexp_matches(
          concat(well_key, section_name, qualifier, keyword, expression_text), '[\r\n]'
      )
      AND length(keyword) <= 10 AND length(expression_text) <= 70
    WINDOW script AS (
        PARTITION BY well_key, qualifier
        ORDER BY sequence_no, section_name, keyword, expression_text
    )
)
SELECT well_key AS propnum,
       qualifier,
       count(*) AS script_lines,
       well_key || string_agg(
           CASE WHEN opens_section THEN chr(10) || ' ' || section_name ELSE '' END
           || chr(10) || '  ' || rpad(keyword, 10, ' ') || rpad(expression_text, 70, ' ')
           || qualifier,
           '' ORDER BY place
       ) AS file_text
FROM fitting
GROUP BY well_key, qualifier
