WITH RECURSIVE visited AS (
    SELECT response_id, '$' AS json_path, TRY_CAST(body AS JSON) AS node
    FROM survey_responses
    WHERE json_type(TRY_CAST(body AS JSON)) IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT response_id, json_path || child.step, child.node
    FROM (
        SELECT response_id,
               json_path,
               unnest(
                   CASE json_type(node)
                       WHEN 'ARRAY' THEN [
                           {step: '[]', node: it} FOR it IN json_extract(node, '$[*]')
                       ]
                       WHEN 'OBJECT' THEN [
                           {step: '.' || it[1], node: it[2]}
                           FOR it IN list_zip(json_keys(node), json_extract(node, '$.*'))
                       ]
                   END
               ) AS child
        FROM visited
    )
)
SELECT json_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS value_type,
       count(*) AS value_count,
       count(DISTINCT response_id) AS documents
FROM visited
GROUP BY ALL
