SELECT *
FROM (SELECT * RENAME (well_key AS propnum) FROM decline_lines)
JOIN reserve_properties USING (propnum)
