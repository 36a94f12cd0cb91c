-- The current figures with one column per month.
SELECT operator_code, jahr, key_data,
       max(value_data) FILTER (monat = '1') AS m1,
       max(value_data) FILTER (monat = '2') AS m2,
       max(value_data) FILTER (monat = '3') AS m3,
       max(value_data) FILTER (monat = '4') AS m4,
       max(value_data) FILTER (monat = '5') AS m5,
       max(value_data) FILTER (monat = '6') AS m6,
       max(value_data) FILTER (monat = '7') AS m7,
       max(value_data) FILTER (monat = '8') AS m8,
       max(value_data) FILTER (monat = '9') AS m9,
       max(value_data) FILTER (monat = '10') AS m10,
       max(value_data) FILTER (monat = '11') AS m11,
       max(value_data) FILTER (monat = '12') AS m12,
       count(*)::INTEGER AS month_count, sum(value_data ORDER BY monat::INTEGER) AS year_total,
       max(file_data_id) AS last_file_id
FROM {{current_balance_figures}}
GROUP BY ALL
