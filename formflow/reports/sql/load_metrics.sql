-- Files, rows and empty values per fact table and energy.
WITH facts AS (
    SELECT 'balance' AS target, file_data_id AS file_id, value_data IS NULL AS blank FROM balance_history
    UNION ALL SELECT 'switching', file_data_id, value_data IS NULL FROM switching_history
    UNION ALL SELECT 'grid_level', file_id, endverbraucher_wv IS NULL FROM grid_level_history
),
files AS (
    SELECT target, file_id, coalesce(energy, 'unregistered') AS kind, count(*) AS n, count(*) FILTER (blank) AS blanks
    FROM facts LEFT JOIN file_registry ON id = file_id
    GROUP BY ALL
)
SELECT target, coalesce(kind, 'all') AS energy, count(*) AS file_count, sum(n)::BIGINT AS row_count,
       sum(blanks)::BIGINT AS null_values, min(n) AS min_file_rows, max(n) AS max_file_rows
FROM files
GROUP BY target, ROLLUP (kind)
