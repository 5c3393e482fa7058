-- Kaplan-Meier estimate of the share still open, per segment and days until a close.
WITH log AS (SELECT * FROM @stage_change_log),
ends AS (
    SELECT opp_id, min(changed_ts) AS first_ts, max(changed_ts) AS last_ts, arg_max(coalesce(stage, '?'), (changed_ts, history_id)) AS stage
    FROM log GROUP BY opp_id
),
spans AS (
    SELECT o.segment, e.stage IN ('5 Closed Lost', '5 Closed Won', '5 Closed Disqualified') AS is_closed,
           (epoch_us(CASE WHEN e.stage IN ('5 Closed Lost', '5 Closed Won', '5 Closed Disqualified') THEN e.last_ts
                          ELSE (SELECT max(changed_ts) FROM stage_history) END) - epoch_us(e.first_ts)) // 86400000000 AS days
    FROM ends e LEFT JOIN opportunities o ON o.opp_id = e.opp_id
),
closes AS (SELECT segment, days, count(*) AS closed FROM spans WHERE is_closed GROUP BY 1, 2),
risk AS (
    SELECT c.segment, c.days, c.closed, count(*) AS at_risk
    FROM closes c JOIN spans s ON s.segment IS NOT DISTINCT FROM c.segment AND s.days >= c.days GROUP BY 1, 2, 3
)
SELECT r.segment, r.days, r.at_risk, r.closed, product(1 - CAST(e.closed AS DOUBLE) / e.at_risk) AS open_share
FROM risk r JOIN risk e ON e.segment IS NOT DISTINCT FROM r.segment AND e.days <= r.days
GROUP BY 1, 2, 3, 4
