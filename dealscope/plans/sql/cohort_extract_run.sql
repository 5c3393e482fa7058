-- The closed cohort with reporting attributes of each opportunity.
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
cohort AS (
    SELECT opp_id, history_id, changed_ts, previous_stage, stage FROM changes
    WHERE from_end = 1 AND stage IN ('5 Closed Lost', '5 Closed Won', '5 Closed Disqualified')
      AND changed_ts BETWEEN TIMESTAMPTZ '2017-07-01 00:00:00+00' AND TIMESTAMPTZ '2017-12-31 23:59:59+00'
)
SELECT c.*, o.opp_name, o.account_name, o.account_group, o.region, o.segment, o.booking, o.owner_name
FROM cohort c LEFT JOIN opportunities o ON c.opp_id = o.opp_id
