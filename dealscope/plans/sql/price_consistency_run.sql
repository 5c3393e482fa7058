-- The price summary with its uniform flag.
WITH stats AS (
    SELECT country, level4, account_group, count(*) AS site_count, count(DISTINCT quote_id) AS quote_count,
           CAST(min(recurring + one_time) AS DECIMAL(18, 2)) AS min_total,
           CAST(sum(recurring + one_time) AS DOUBLE) / count(recurring + one_time) AS avg_total,
           CAST(max(recurring + one_time) AS DECIMAL(18, 2)) AS max_total,
           CAST(first(recurring + one_time ORDER BY quote_id, site_id, recurring + one_time NULLS LAST) AS DECIMAL(18, 2)) AS first_total
    FROM price_lines GROUP BY country, level4, account_group
)
SELECT *, CASE WHEN min_total IS NULL AND max_total IS NULL THEN NULL ELSE min_total = max_total END AS uniform FROM stats
