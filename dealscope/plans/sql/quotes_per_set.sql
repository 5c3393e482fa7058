-- Linked-quote rows per quote set (a NULL base id is one set), per opportunity.
WITH l AS (SELECT * FROM milestones WHERE opp_id IS NOT NULL AND quote_type = 'Linked Quote'),
n AS (SELECT opp_id, count(*) AS n FROM l GROUP BY opp_id),
d AS (SELECT opp_id, count(*) AS d FROM (SELECT DISTINCT opp_id, base_quote_id FROM l) GROUP BY opp_id)
SELECT n.opp_id, 'QUOTES_PER_MULTI_QUOTE' AS event_name, 'STATIC' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, CASE WHEN d = 0 THEN 0.0 ELSE floor(CAST(n AS DOUBLE) / CAST(d AS DOUBLE) * 100.0 + 0.5) / 100.0 END AS value
FROM n JOIN d ON n.opp_id = d.opp_id
