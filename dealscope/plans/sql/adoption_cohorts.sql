-- Weekly cohorts of newly quoted eligible opportunities.
WITH weeks AS (
    SELECT CAST(w AS TIMESTAMPTZ) AS w
    FROM range(TIMESTAMP '2017-04-16 00:00:00', TIMESTAMP '2018-12-31 00:00:00', INTERVAL 7 DAY) AS r(w)
),
q AS (
    SELECT opp_id, milestone_ts AS t, quote_type,
           row_number() OVER (PARTITION BY opp_id ORDER BY milestone_ts, quote_id, quote_type NULLS FIRST) AS rn
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL AND replace(milestone_id, ',', '') = '10001010'
),
el AS (
    SELECT opp_id, min(changed_ts) AS lo, max(changed_ts) AS hi FROM stage_history
    WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL AND changed_ts >= TIMESTAMPTZ '2017-04-16 00:00:00+00'
      AND stage IS NOT NULL AND stage NOT IN ('0 Identify', '1 Qualify', '5 Closed Lost', '5 Closed Disqualified')
    GROUP BY opp_id
),
first_quote AS (SELECT q.* FROM q JOIN el ON q.opp_id = el.opp_id WHERE q.rn = 1 AND q.t BETWEEN el.lo AND el.hi)
SELECT f.opp_id, 'PPA_COUNT' AS event_name, 'TRENDING' AS event_type, CAST(weeks.w AS DATE) AS end_date,
       CASE WHEN f.quote_type = 'Base Quote' THEN 1 ELSE 0 END AS value
FROM first_quote f JOIN weeks ON f.t BETWEEN weeks.w - INTERVAL 7 DAY AND weeks.w
