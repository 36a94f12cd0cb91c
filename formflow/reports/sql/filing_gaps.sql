-- Runs of due months without a delivery figure, found by listing every due month.
WITH reported AS (
    SELECT operator_code, key_data, 12 * jahr::INTEGER + monat::INTEGER - 1 AS m
    FROM {{current_balance_figures}}
    WHERE key_data IN ('2022', '1633')
),
missing AS (
    SELECT operator_code, key_data, unnest(range(first_m, (SELECT max(m) FROM reported) + 1)) AS m
    FROM (SELECT operator_code, key_data, min(m) AS first_m FROM reported GROUP BY ALL)
    EXCEPT SELECT * FROM reported
)
SELECT operator_code, key_data,
       make_date(min(m) // 12, min(m) % 12 + 1, 1) AS gap_start, make_date(max(m) // 12, max(m) % 12 + 1, 1) AS gap_end,
       count(*)::INTEGER AS month_count, max(m) = (SELECT max(m) FROM reported) AS still_open
FROM (SELECT *, m - row_number() OVER (PARTITION BY operator_code, key_data ORDER BY m) AS run FROM missing)
GROUP BY operator_code, key_data, run
