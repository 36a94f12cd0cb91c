-- The cell profile with exact counts of distinct values, which the query estimates.
SELECT sheet_name, address, count(*) AS filled_count, count(number_value) AS number_count,
       count(DISTINCT (value_type, number_value, text_value)) AS distinct_values
FROM {{staged_sheet_scan}}
GROUP BY ALL
