-- Per quote set touched by the pricing desk: desk rows over linked rows, summed per ever-open opportunity.
WITH l AS (
    SELECT opp_id, base_quote_id,
           CASE WHEN replace(milestone_id, ',', '') IN ('10251109', '10251110', '10301109', '10301110') THEN 1 ELSE 0 END AS is_desk
    FROM milestones WHERE opp_id IS NOT NULL AND quote_type = 'Linked Quote'
),
sets AS (SELECT opp_id, base_quote_id, sum(is_desk) AS desk, count(*) AS linked FROM l GROUP BY opp_id, base_quote_id),
open_opps AS (SELECT DISTINCT opp_id FROM stage_history WHERE stage IN ('2 Solve', '3 Propose', '4 Negotiate'))
SELECT opp_id, 'MULTI_QUOTE_SET' AS event_name, 'ROLLING' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, sum(CASE WHEN linked = 0 THEN 0.0 ELSE floor(CAST(desk AS DOUBLE) / CAST(linked AS DOUBLE) * 100.0 + 0.5) / 100.0 END) AS value
FROM sets
WHERE desk >= 1 AND opp_id IN (SELECT opp_id FROM open_opps)
GROUP BY opp_id
