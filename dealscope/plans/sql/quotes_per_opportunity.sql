-- Distinct quotes per opportunity, dated at its first milestone.
SELECT opp_id, 'NO_OF_QUOTES' AS event_name, 'ROLLING' AS event_type,
       CAST(min(milestone_ts) AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date,
       count(DISTINCT quote_id) AS value
FROM milestones WHERE opp_id IS NOT NULL GROUP BY opp_id
