-- Site rows per linked quote, joined on the quote id only, dated at the link.
WITH l AS (
    SELECT line_id, file_name, line_no, line, string_split(line, '|') AS raw
    FROM landing_lines WHERE feed = 'sites'
),
t AS (SELECT *, list_transform(raw, lambda x: nullif(trim(x), '')) AS f, len(raw) AS n FROM l),
ok AS (SELECT * FROM t WHERE f[1] IS DISTINCT FROM 'QTE_ID' AND n = 18),
sites AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS quote_id, TRY_CAST(f[3] AS BIGINT) AS opp_id, TRY_CAST(f[7] AS BIGINT) AS site_id
    FROM ok
),
sc AS (
    SELECT opp_id AS site_opp_id, quote_id, count(*) AS site_count FROM sites
    WHERE quote_id IS NOT NULL AND site_id IS NOT NULL GROUP BY opp_id, quote_id
),
lq AS (
    SELECT opp_id, quote_id, CAST(min(linked_ts) AS DATE) AS start_date FROM milestones
    WHERE quote_type = 'Linked Quote' GROUP BY opp_id, quote_id
)
SELECT lq.opp_id, lq.quote_id, sc.site_opp_id, 'SITE_PER_MULTI_QUOTE' AS event_name, 'ROLLING' AS event_type,
       lq.start_date, CAST(NULL AS DATE) AS end_date, sc.site_count AS value
FROM lq JOIN sc ON lq.quote_id = sc.quote_id
