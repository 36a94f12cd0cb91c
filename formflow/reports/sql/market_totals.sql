-- The current figures summed by month, quarter and year.
SELECT jahr, key_data, period_name, sum(value_data) AS total_value, count(*) AS figure_count,
       count(DISTINCT operator_code) AS operator_count
FROM (
    SELECT *, unnest([monat, 'Q' || ((monat::INTEGER + 2) // 3), 'year']) AS period_name FROM {{current_balance_figures}}
)
GROUP BY ALL
