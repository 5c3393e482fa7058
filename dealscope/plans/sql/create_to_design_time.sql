-- Stage history: earliest start row to the latest 2 Solve row, whole days.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
s AS (SELECT opp_id, min(changed_ts) AS st FROM h GROUP BY opp_id),
e AS (SELECT opp_id, max(changed_ts) AS en FROM h WHERE stage = '2 Solve' GROUP BY opp_id)
SELECT s.opp_id, 'OPP_DESIGN' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
