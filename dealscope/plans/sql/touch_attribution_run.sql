-- Every touch before a win earns an equal share of the booking.
WITH last AS (
    SELECT opp_id, stage, changed_ts FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts DESC, history_id DESC) = 1
),
touches AS (
    SELECT DISTINCT a.activity_id, a.campaign_id, c.campaign_type, p.opp_id
    FROM activities a JOIN campaigns c ON c.campaign_id = a.campaign_id AND c.campaign_type IS NOT NULL
    JOIN people p ON p.person_id = a.person_id
    JOIN last w ON w.opp_id = p.opp_id AND w.stage = '5 Closed Won' AND a.activity_ts <= w.changed_ts
),
shared AS (SELECT *, count(*) OVER (PARTITION BY opp_id) AS n FROM touches)
SELECT s.campaign_id, s.campaign_type, count(*) AS touches, count(DISTINCT s.opp_id) AS wins,
       sum(coalesce(CAST(o.booking AS DOUBLE), 0) / s.n) AS credited
FROM shared s LEFT JOIN opportunities o ON o.opp_id = s.opp_id
GROUP BY 1, 2
