-- Frequency index of country and offer values (ties by value).
WITH v AS (
    SELECT 'country' AS "column", country AS value FROM price_lines WHERE country IS NOT NULL
    UNION ALL SELECT 'level4', level4 FROM price_lines WHERE level4 IS NOT NULL
),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY "column", value)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS idx, n
FROM c
