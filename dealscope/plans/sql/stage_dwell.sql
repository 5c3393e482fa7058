-- Per opportunity and stage: first entry, visits and whole seconds until the next real change.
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
visits AS (
    SELECT opp_id, stage, changed_ts,
           lead(changed_ts) OVER (PARTITION BY opp_id ORDER BY changed_ts, history_id) AS left_ts
    FROM kept
)
SELECT opp_id, stage, min(changed_ts) AS entered_ts, count(*) AS visits,
       CAST(sum(CAST(trunc((epoch_us(left_ts) - epoch_us(changed_ts)) / 1000000.0) AS BIGINT)) AS BIGINT) AS dwell_seconds
FROM visits GROUP BY opp_id, stage
