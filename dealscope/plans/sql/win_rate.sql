-- Closed and won opportunities per quarter of the closing change and segment.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
seq AS (
    SELECT *,
           lag(stage) OVER (PARTITION BY opp_id ORDER BY changed_ts, history_id) AS prev_stage,
           row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts, history_id) AS pos
    FROM h
),
kept AS (SELECT * FROM seq WHERE pos = 1 OR stage IS DISTINCT FROM prev_stage),
changes AS (
    SELECT *, lag(stage) OVER (PARTITION BY opp_id ORDER BY changed_ts, history_id) AS previous_stage,
           row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts DESC, history_id DESC) AS from_end
    FROM kept
),
closed AS (SELECT opp_id, changed_ts, stage FROM changes WHERE from_end = 1 AND stage IN ('5 Closed Lost', '5 Closed Won', '5 Closed Disqualified'))
SELECT CAST(date_trunc('quarter', CAST(c.changed_ts AS DATE)) AS DATE) AS quarter, o.segment,
       count(*) AS closed, count(*) FILTER (WHERE c.stage = '5 Closed Won') AS won,
       CAST(count(*) FILTER (WHERE c.stage = '5 Closed Won') AS DOUBLE) / count(*) AS win_rate
FROM closed c LEFT JOIN opportunities o ON c.opp_id = o.opp_id
GROUP BY ALL
