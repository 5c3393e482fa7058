-- Per quote: first to last approval or download event, never below 0 days.
WITH c AS (
    SELECT quote_id, min(modified_ts) AS st, max(modified_ts) AS en FROM contract_log
    WHERE quote_id IS NOT NULL AND modified_ts IS NOT NULL
      AND modification IN ('Amendment Status updated to CD-Approved', 'Amendment Status updated to Downloaded')
    GROUP BY quote_id
),
pairs AS (SELECT DISTINCT opp_id, quote_id FROM milestones WHERE opp_id IS NOT NULL AND quote_id IS NOT NULL)
SELECT p.opp_id, c.quote_id, 'CONTRACT_EXECUTION' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       greatest(datediff('day', CAST(st AS DATE), CAST(en AS DATE)), 0) AS value
FROM c JOIN pairs p ON c.quote_id = p.quote_id
