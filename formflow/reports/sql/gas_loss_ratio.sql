-- Yearly losses over deliveries, with the year's median.
WITH figures AS {{current_balance_figures}}
SELECT *, losses / delivered AS loss_ratio, median(losses / delivered) OVER (PARTITION BY jahr) AS median_ratio
FROM (
    SELECT operator_code, jahr, count(*)::INTEGER AS month_count,
           sum(d.value_data) AS delivered, sum(l.value_data) AS losses
    FROM figures d JOIN figures l USING (operator_code, jahr, monat)
    WHERE d.key_data = '2022' AND l.key_data = '2025'
    GROUP BY ALL
)
WHERE delivered > 0
