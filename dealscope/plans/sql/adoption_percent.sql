-- Per snapshot week, percentage of eligible opportunities that adopted base quotes.
WITH weeks AS (
    SELECT CAST(w AS TIMESTAMPTZ) AS w
    FROM range(TIMESTAMP '2017-04-16 00:00:00', TIMESTAMP '2018-12-31 00:00:00', INTERVAL 7 DAY) AS r(w)
),
h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
as_of_rows AS (
    SELECT weeks.w, h.opp_id, h.stage,
           row_number() OVER (PARTITION BY weeks.w, h.opp_id ORDER BY h.changed_ts DESC, h.history_id DESC) AS rn
    FROM weeks JOIN h ON h.changed_ts <= weeks.w
),
base AS (SELECT opp_id, min(milestone_ts) AS base_ts FROM milestones WHERE opp_id IS NOT NULL AND quote_type = 'Base Quote' GROUP BY opp_id),
snapshots AS (
    SELECT a.opp_id, 'PPA_COUNT' AS event_name, 'TRENDING' AS event_type, CAST(a.w AS DATE) AS end_date,
           CASE WHEN b.base_ts <= a.w THEN 1 ELSE 0 END AS value
    FROM as_of_rows a LEFT JOIN base b ON a.opp_id = b.opp_id
    WHERE a.rn = 1 AND a.stage IS NOT NULL
      AND a.stage NOT IN ('0 Identify', '1 Qualify', '5 Closed Lost', '5 Closed Disqualified')
)
SELECT end_date AS week, 100.0 * sum(value) / count(*) AS pct FROM snapshots GROUP BY end_date
