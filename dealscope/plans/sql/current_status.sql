-- Last real stage change after 2016-01-01, labelled by stage.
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
SELECT opp_id,
       CASE stage WHEN '0 Identify' THEN 'IDENTIFY' WHEN '1 Qualify' THEN 'QUALIFY' WHEN '2 Solve' THEN 'SOLVE'
                  WHEN '3 Propose' THEN 'PROPOSE' WHEN '4 Negotiate' THEN 'NEGOTIATE'
                  WHEN '5 Closed Lost' THEN 'CLOSED_LOST' WHEN '5 Closed Won' THEN 'CLOSED_WON'
                  WHEN '5 Closed Disqualified' THEN 'CLOSED_DISQUALIFIED' ELSE 'Unknown' END AS event_name,
       'ROLLING' AS event_type, CAST(NULL AS DATE) AS start_date, CAST(changed_ts AS DATE) AS end_date,
       CAST(1 AS BIGINT) AS value
FROM changes
WHERE from_end = 1 AND changed_ts > TIMESTAMPTZ '2016-01-01 00:00:00+00'
