-- Expected bookings of the opportunities open at the end of June 2018.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts <= TIMESTAMPTZ '2018-06-30 23:59:59+00'),
now AS (SELECT opp_id, stage FROM h QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts DESC, history_id DESC) = 1),
shares AS (
    SELECT p.stage, avg(CASE WHEN n.stage = '5 Closed Won' THEN 1.0 ELSE 0.0 END) AS win_share
    FROM now n JOIN (SELECT DISTINCT opp_id, stage FROM h) p USING (opp_id)
    WHERE n.stage IN ('5 Closed Lost', '5 Closed Won', '5 Closed Disqualified')
    GROUP BY p.stage
)
SELECT n.opp_id, n.stage, o.region, o.booking, s.win_share, CAST(o.booking AS DOUBLE) * s.win_share AS expected
FROM now n LEFT JOIN shares s ON s.stage = n.stage LEFT JOIN opportunities o ON o.opp_id = n.opp_id
WHERE n.stage IN ('0 Identify', '1 Qualify', '2 Solve', '3 Propose', '4 Negotiate')
