-- APPROVAL_TIME: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10301130') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10601010') GROUP BY opp_id)
SELECT s.opp_id, 'APPROVAL_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
