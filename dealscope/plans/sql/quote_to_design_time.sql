-- Midnight of the first quote creation date to the latest Solve stage time.
WITH s AS (
    SELECT opp_id, CAST(CAST(min(milestone_ts) AS DATE) AS TIMESTAMPTZ) AS st
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
      AND replace(milestone_id, ',', '') IN ('10001010', '10001088', '10001410')
    GROUP BY opp_id
),
e AS (
    SELECT opp_id, max(changed_ts) AS en FROM stage_history
    WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL AND stage = '2 Solve'
    GROUP BY opp_id
)
SELECT s.opp_id, 'DESIGN_QUOTE' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
