-- The grid level quantities of each operator's latest return per year.
WITH latest AS (
    SELECT h.*, split_part(file_name, '_', 1) AS operator_code, regexp_extract(file_name, '_([0-9]{4})_', 1) AS jahr
    FROM (SELECT DISTINCT * FROM grid_level_history) h JOIN file_registry ON id = file_id
    WHERE file_events = 'Success' AND jahr <> ''
    QUALIFY file_id = max(file_id) OVER (PARTITION BY operator_code, jahr)
),
numbers AS (
    SELECT *,
       try_cast(replace(regexp_extract(lower(text),
           '^[\s\v\x85\p{Z}]*([+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|nan|inf|infinity))[\s\v\x85\p{Z}]*$',
           1), '_', '') AS DOUBLE) AS number
    FROM (SELECT *, unnest([1, 2, 3]) AS field, unnest([endverbraucher_wv, einspeiser, pumpspeicher]) AS text FROM latest)
)
SELECT jahr, ckey,
       sum(number) FILTER (field = 1 AND isfinite(number)) AS consumer_total,
       sum(number) FILTER (field = 2 AND isfinite(number)) AS feed_in_total,
       sum(number) FILTER (field = 3 AND isfinite(number)) AS pumped_total,
       count(DISTINCT operator_code) AS operator_count,
       count(text) FILTER (NOT coalesce(isfinite(number), false)) AS unreadable_values
FROM numbers
GROUP BY ALL
