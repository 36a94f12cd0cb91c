-- The ten operators with the most switches per year and key.
SELECT jahr, key_data, (row_number() OVER (market ORDER BY switches DESC, operator_code))::INTEGER AS rank_no,
       operator_code, switches, switches / nullif(sum(switches) OVER market, 0) AS market_share
FROM (SELECT jahr, key_data, operator_code, sum(value_data) AS switches FROM {{current_switching_figures}} GROUP BY ALL)
WINDOW market AS (PARTITION BY jahr, key_data)
QUALIFY rank_no <= 10
