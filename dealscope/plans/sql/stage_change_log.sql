-- Stage history without consecutive repeats, with the previous kept stage.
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
)
SELECT opp_id, history_id, changed_ts, stage, previous_stage FROM changes
