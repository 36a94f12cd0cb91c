-- Each current figure with the one a year before and its running sum.
WITH figures AS {{current_balance_figures}}
SELECT f.operator_code, f.jahr, f.monat, f.key_data, f.value_data, p.value_data AS prior_value,
       (f.value_data - p.value_data) / nullif(abs(p.value_data), 0) AS change_ratio,
       sum(f.value_data) OVER (PARTITION BY f.operator_code, f.key_data, f.jahr ORDER BY f.monat::INTEGER) AS year_to_date
FROM figures f
LEFT JOIN figures p ON p.operator_code = f.operator_code AND p.key_data = f.key_data AND p.monat = f.monat
                   AND p.jahr::INTEGER = f.jahr::INTEGER - 1
