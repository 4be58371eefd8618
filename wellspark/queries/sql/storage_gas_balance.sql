-- uses: field_readings
SELECT *, sum(net_stored) OVER (PARTITION BY field_name ORDER BY month_start) AS balance
FROM (
    SELECT field_name,
           month_start,
           coalesce(sum(gas_injection_volume), 0) AS injected,
           coalesce(sum(gas_production_volume), 0) AS withdrawn,
           injected - withdrawn AS net_stored
    FROM field_readings
    WHERE contains(field_name, 'Storage')
    GROUP BY field_name, month_start
)
