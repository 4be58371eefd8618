WITH lines AS (
    SELECT file_name, unnest(parts) AS text, generate_subscripts(parts, 1)::INTEGER AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS parts FROM forecast_exports)
), kinds AS (
    SELECT *, length(regexp_extract(text, '^ {0,2}')) AS indent
    FROM lines
    WHERE trim(text, ' ') <> ''
), wells AS (
    SELECT *, count_if(indent = 0) OVER (PARTITION BY file_name ORDER BY line_no) AS well_no
    FROM kinds
)
SELECT file_name,
       line_no,
       last_value(CASE WHEN indent = 0 THEN trim(text, ' ') END IGNORE NULLS) OVER well AS well_id,
       last_value(CASE WHEN indent = 1 THEN trim(text, ' ') END IGNORE NULLS)
           OVER well AS section_name,
       count_if(indent = 2) OVER well::INTEGER AS sequence_no,
       nullif(trim(text[83:], ' '), '') AS qualifier,
       nullif(trim(text[3:12], ' '), '') AS keyword,
       nullif(trim(text[13:82], ' '), '') AS expression_text
FROM wells
WINDOW well AS (PARTITION BY file_name, well_no ORDER BY line_no)
QUALIFY indent = 2
