-- Per contracted quote: creation date and first / last approval and download dates.
WITH c AS (
    SELECT quote_id, CAST(modified_ts AS DATE) AS d, CASE WHEN modification LIKE '%Associated%' THEN 'Creation' ELSE regexp_extract(modification, '([^ ]*)$', 1) END AS status FROM contract_log
    WHERE quote_id IS NOT NULL AND modified_ts IS NOT NULL AND event IN ('Status Update', 'Quote-Association')
),
a AS (
    SELECT quote_id,
           min(d) FILTER (WHERE status = 'Creation') AS created_date,
           min(d) FILTER (WHERE status = 'CD-Approved') AS fa, max(d) FILTER (WHERE status = 'CD-Approved') AS la,
           min(d) FILTER (WHERE status = 'Downloaded') AS fd, max(d) FILTER (WHERE status = 'Downloaded') AS ld
    FROM c GROUP BY quote_id
)
SELECT quote_id, created_date,
       CASE WHEN fa IS NOT NULL AND fd IS NOT NULL THEN fa END AS first_approved,
       CASE WHEN fa IS NOT NULL AND fd IS NOT NULL THEN la END AS last_approved,
       CASE WHEN fa IS NOT NULL AND fd IS NOT NULL THEN fd END AS first_downloaded,
       CASE WHEN fa IS NOT NULL AND fd IS NOT NULL THEN ld END AS last_downloaded
FROM a WHERE created_date IS NOT NULL
