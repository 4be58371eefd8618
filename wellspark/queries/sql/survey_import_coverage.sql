-- uses: survey_import_outcomes
SELECT count(*) AS wells_tried,
       count(*) FILTER (outcome = 'loaded') AS wells_loaded,
       count(*) FILTER (outcome IN ('no data', 'elements do not exist')) AS wells_empty,
       count(*) FILTER (outcome = 'fetch failed') AS wells_failed,
       round_even(100 * wells_empty / nullif(wells_tried, 0), 0) / 100 AS empty_ratio
FROM survey_import_outcomes
