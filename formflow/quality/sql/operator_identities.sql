-- The operators that chains of equal registration numbers and company names connect.
WITH RECURSIVE claims AS (
    SELECT DISTINCT split_part(file_name, '_', 1) AS code,
           nullif(lower(trim(registration, ' ')), '') AS number, nullif(lower(trim(company, ' ')), '') AS name
    FROM {{return_headers}} JOIN file_registry ON id = file_id
),
links AS (
    SELECT a.code AS here, b.code AS there FROM claims a JOIN claims b USING (number)
    UNION SELECT a.code, b.code FROM claims a JOIN claims b USING (name)
),
reach (code, origin) AS (
    SELECT code, code FROM claims
    UNION SELECT there, origin FROM reach JOIN links ON here = code
)
SELECT DISTINCT code AS operator_code, identity_code,
       count(DISTINCT code) OVER same AS operator_count, count(DISTINCT name) OVER same AS name_count
FROM claims JOIN (SELECT code, min(origin) AS identity_code FROM reach GROUP BY code) USING (code)
WINDOW same AS (PARTITION BY identity_code)
