-- The column sets of the staged CSV files against the most common one.
WITH headers AS (
    SELECT list_sort(json_keys(records[1])) AS names, min(staged_id) AS first_staged_id, count(*) AS payload_count,
           sum(len(records))::BIGINT AS record_count
    FROM {{staged_csv_payloads}}
    WHERE len(records) > 0
    GROUP BY ALL
)
SELECT first_staged_id, coalesce(array_to_string(names, '|'), '') AS column_names, payload_count, record_count,
       coalesce(array_to_string([n FOR n IN usual IF NOT list_contains(names, n)], '|'), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(usual, n)], '|'), '') AS extra_columns
FROM (SELECT *, first(names) OVER (ORDER BY payload_count DESC, first_staged_id) AS usual FROM headers)
