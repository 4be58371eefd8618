SELECT l.* REPLACE (left(p.property_code, 12) AS well_key)
FROM reserve_properties p
JOIN decline_lines l ON l.well_key = p.propnum
WHERE upper(rtrim(p.area, ' ')) IN ('KEN', 'CIO')
  AND upper(rtrim(p.rsv_cat, ' ')) = '1PDP'
  AND regexp_full_match(upper(l.qualifier), '(PLAN23|NS0[17](18|19|20|21|22)) *')
