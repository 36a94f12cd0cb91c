-- Each file's rows per fact table before and after copies and repeats are dropped.
WITH files AS (
    SELECT 'balance' AS target, file_data_id AS file_id, count(*) AS rows_before, count(DISTINCT h) AS different
    FROM balance_history h GROUP BY 2
    UNION ALL
    SELECT 'switching', file_data_id, count(*), count(DISTINCT h) FROM switching_history h GROUP BY 2
    UNION ALL
    SELECT 'grid_level', file_id, count(*), count(DISTINCT h) FROM grid_level_history h GROUP BY 2
)
SELECT target, file_id, rows_before, if(kept_file_id IS NULL, different, 0) AS rows_after, kept_file_id
FROM (
    SELECT *, nullif(min(id) OVER (PARTITION BY target, hash), file_id) AS kept_file_id
    FROM files LEFT JOIN file_registry ON id = file_id AND file_events = 'Success'
)
