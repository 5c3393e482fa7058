-- Opportunity creation to the latest contract-signed milestone.
WITH m AS (SELECT * FROM milestones WHERE opp_id IS NOT NULL),
s AS (SELECT opp_id, min(opp_created_ts) AS st FROM m GROUP BY opp_id),
e AS (SELECT opp_id, max(milestone_ts) AS en FROM m WHERE replace(milestone_id, ',', '') = '10601020' GROUP BY opp_id)
SELECT s.opp_id, 'OPP_CONTRACT_SIGN' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
WHERE st IS NOT NULL AND en IS NOT NULL
