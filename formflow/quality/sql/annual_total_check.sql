-- The yearly totals that differ from their months.
SELECT staged_id, k.file_id, k.sheet_name, key_data, number_value AS reported_total, month_sum, month_count
FROM (
    SELECT staged_id, file_id, sheet_name, key_data, row_no, max(col_no) + 1 AS col_no,
           coalesce(sum(value_data ORDER BY col_no) FILTER (isfinite(value_data)), 0) AS month_sum,
           (count(*) FILTER (isfinite(value_data)))::INTEGER AS month_count
    FROM {{layout_slots}}
    GROUP BY staged_id, file_id, sheet_name, key_data, row_no
) k
JOIN {{staged_sheet_scan}} USING (staged_id, row_no, col_no)
WHERE abs(number_value - month_sum) > 0.01
