-- Per pipeline stage: opportunities that reached it and those with a higher-stage row after the first entry (by time, then history id).
WITH h AS (
    SELECT opp_id, row(changed_ts, history_id) AS saved,
           CASE stage WHEN '0 Identify' THEN 0 WHEN '1 Qualify' THEN 1 WHEN '2 Solve' THEN 2
                      WHEN '3 Propose' THEN 3 WHEN '4 Negotiate' THEN 4 WHEN '5 Closed Won' THEN 5 END AS r
    FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL
),
ranked AS (SELECT * FROM h WHERE r IS NOT NULL),
entries AS (SELECT opp_id, r, min(saved) AS first_in FROM ranked WHERE r < 5 GROUP BY opp_id, r),
flags AS (
    SELECT e.opp_id, e.r,
           EXISTS (SELECT 1 FROM ranked x WHERE x.opp_id = e.opp_id AND x.r > e.r AND x.saved > e.first_in) AS advanced
    FROM entries e
)
SELECT CASE r WHEN 0 THEN '0 Identify' WHEN 1 THEN '1 Qualify' WHEN 2 THEN '2 Solve' WHEN 3 THEN '3 Propose' ELSE '4 Negotiate' END AS stage,
       count(*) AS reached, count(*) FILTER (WHERE advanced) AS advanced,
       CAST(count(*) FILTER (WHERE advanced) AS DOUBLE) / count(*) AS conversion
FROM flags GROUP BY r
