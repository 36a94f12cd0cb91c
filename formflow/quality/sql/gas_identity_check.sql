-- Deliveries less load-metered consumers and households, against the reported rest.
SELECT file_data_id, jahr, monat,
       max(value_data) FILTER (key_data = '2022') - max(value_data) FILTER (key_data = '2031')
           - max(value_data) FILTER (key_data = '2028') AS expected_rest,
       max(value_data) FILTER (key_data = '2032') AS reported_rest,
       abs(expected_rest - reported_rest) <= 0.01 AS consistent
FROM balance_history
WHERE isfinite(value_data) AND key_data IN ('2022', '2031', '2028', '2032')
GROUP BY file_data_id, jahr, monat
HAVING count(DISTINCT key_data) = 4
