-- Per quote: association at version 0 to the final download, never below 0 days.
WITH c AS (SELECT * FROM contract_log WHERE quote_id IS NOT NULL AND modified_ts IS NOT NULL),
s AS (SELECT quote_id, min(modified_ts) AS st FROM c WHERE event = 'Quote-Association' AND quote_version = 0 GROUP BY quote_id),
e AS (
    SELECT quote_id, max(modified_ts) AS en FROM c
    WHERE event = 'Status Update' AND modification = 'Amendment Status updated to Downloaded' GROUP BY quote_id
),
pairs AS (SELECT DISTINCT opp_id, quote_id FROM milestones WHERE opp_id IS NOT NULL AND quote_id IS NOT NULL)
SELECT p.opp_id, s.quote_id, 'FINAL_CONTRACT_GENERATION' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       greatest(datediff('day', CAST(st AS DATE), CAST(en AS DATE)), 0) AS value
FROM s JOIN e ON s.quote_id = e.quote_id JOIN pairs p ON s.quote_id = p.quote_id
