-- Draft-contract milestone rows (10601013) per active opportunity.
WITH active AS (
    SELECT DISTINCT opp_id FROM opportunities
    WHERE stage IN ('2 Solve', '3 Propose', '4 Negotiate', '5 Closed Won')
)
SELECT m.opp_id, 'DRAFT_WITH_PRICING_VOL' AS event_name, 'ROLLING' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, count(*) AS value
FROM milestones m
WHERE m.opp_id IN (SELECT opp_id FROM active) AND replace(m.milestone_id, ',', '') = '10601013'
GROUP BY m.opp_id
