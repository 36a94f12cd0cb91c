-- Switches per thousand MWh over the months that have both figures.
-- DuckDB 2.0 loses rows in this join unless its inputs are materialized.
WITH b AS MATERIALIZED {{current_balance_figures}},
s AS MATERIALIZED {{current_switching_figures}}
SELECT operator_code, if(b.key_data = '2022', 'Gas', 'Strom') AS energy, jahr, count(*)::INTEGER AS month_count,
       sum(b.value_data) AS delivered, sum(s.value_data) AS switches,
       if(delivered > 0, 1000 * switches / delivered, NULL) AS switches_per_gwh
FROM b JOIN s USING (operator_code, jahr, monat)
WHERE (b.key_data, s.key_data) IN (('2022', '1652'), ('1633', '1'))
GROUP BY operator_code, b.key_data, jahr
