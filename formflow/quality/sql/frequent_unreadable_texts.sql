-- The texts behind at least 1% of the lost cells.
SELECT raw_value, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM {{number_cast_report}}
WHERE lost
GROUP BY raw_value
QUALIFY 100 * approx_count >= total_count
