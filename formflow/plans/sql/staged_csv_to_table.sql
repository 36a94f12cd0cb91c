-- Typed meter readings, accepted or not.
WITH records AS (
    SELECT staged_id, file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM {{staged_csv_payloads}}
),
fields AS (
    SELECT *, replace(lower(trim(heading, ' ')), 'ä', 'ae') AS name
    FROM (
        SELECT staged_id, record_no, unnest(json_keys(record)) AS heading,
               unnest(json_extract_string(record, '$.*')) AS text
        FROM records
    )
),
picked AS (
    SELECT staged_id, file_id, record_no,
           first(text ORDER BY heading) FILTER (name = 'zaehlpunkt') AS zaehlpunkt,
           first(text ORDER BY heading) FILTER (name = 'monat') AS monat,
           first(text ORDER BY heading) FILTER (name = 'menge') AS amount
    FROM records LEFT JOIN fields USING (staged_id, record_no)
    GROUP BY ALL
)
SELECT staged_id, file_id, record_no, zaehlpunkt, monat,
       try_cast(replace(regexp_extract(lower(amount),
           '^[\s\v\x85\p{Z}]*([+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|nan|inf|infinity))[\s\v\x85\p{Z}]*$',
           1), '_', '') AS DOUBLE) AS menge,
       zaehlpunkt IS NOT NULL AND monat IS NOT NULL AND coalesce(isfinite(menge), false) AS accepted
FROM picked
