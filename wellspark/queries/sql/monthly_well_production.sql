-- uses: well_readings
SELECT well_key,
       month_start,
       coalesce(sum(gas_production_volume), 0) AS gas,
       coalesce(sum(oil_production_volume), 0) AS oil,
       coalesce(sum(water_production_volume), 0) AS water,
       count(DISTINCT reading_day)::INTEGER AS reported_days,
       (count(DISTINCT reading_day)
        FILTER (gas_production_volume > 0 OR oil_production_volume > 0))::INTEGER AS producing_days,
       CASE WHEN oil > 0 THEN gas / oil END AS gas_oil_ratio,
       CASE WHEN oil + water > 0 THEN water / (oil + water) END AS water_cut
FROM well_readings
GROUP BY well_key, month_start
