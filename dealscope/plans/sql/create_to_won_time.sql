-- First stage change to the last one, when the last (ties by history id) is Closed Won.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
f AS (SELECT opp_id, min(changed_ts) AS st FROM h GROUP BY opp_id),
l AS (
    SELECT opp_id, changed_ts AS en, stage,
           row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts DESC, history_id DESC) AS rn
    FROM h
)
SELECT f.opp_id, 'OPP_CONTRACT_SIGN' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM f JOIN l ON f.opp_id = l.opp_id
WHERE l.rn = 1 AND l.stage = '5 Closed Won'
