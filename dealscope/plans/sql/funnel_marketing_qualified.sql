-- MQL rows attributed to the last touch; campaign cost split over its rows.
WITH entries AS (
    SELECT lead_id,
           min(changed_ts) FILTER (WHERE new_value IN ('Marketing Qualified Lead', 'Connected-Still Qualifying',
                                   'Outreach Made-Pending Response', 'Qualified', 'Disqualified')) AS mql_ts,
           min(changed_ts) FILTER (WHERE changed_by IS NOT NULL AND changed_by NOT BETWEEN 700000 AND 700039) AS sal_ts,
           min(changed_ts) FILTER (WHERE new_value = 'Qualified') AS sql_ts
    FROM lead_history
    WHERE field = 'Status' AND lead_id IS NOT NULL AND changed_ts IS NOT NULL
    GROUP BY lead_id
),
typed AS (SELECT * FROM campaigns WHERE campaign_type IS NOT NULL),
acts AS (
    SELECT DISTINCT a.* FROM activities a
    WHERE a.person_id IS NOT NULL AND a.activity_ts IS NOT NULL AND a.campaign_id IN (SELECT campaign_id FROM typed)
      AND a.person_id IN (SELECT person_id FROM people WHERE lead_id IS NOT NULL)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY activity_ts DESC, activity_id DESC) AS rn FROM acts
),
touches AS (
    SELECT r.person_id, p.lead_id, p.opp_id, r.activity_id, r.activity_ts, r.activity_type, r.campaign_id,
           c.campaign_type, c.created_ts AS campaign_created_ts, c.cost,
           p.first_name, p.last_name, p.email, p.organization, p.account_group
    FROM ranked r JOIN people p ON r.person_id = p.person_id JOIN typed c ON r.campaign_id = c.campaign_id
    WHERE r.rn = 1
),
rows_ AS (
    SELECT x.*, CAST(x.cost AS DOUBLE) / count(*) OVER (PARTITION BY x.campaign_id) AS unit_cost FROM (
        SELECT e.lead_id, t.campaign_id, t.person_id, t.opp_id, t.campaign_type, CAST(NULL AS VARCHAR) AS activity_type,
               t.activity_id, t.activity_ts, t.first_name, t.last_name, t.email, t.organization, t.account_group,
               'MQL' AS event_name, 'ROLLING' AS event_type, e.mql_ts AS start_ts, CAST(1 AS BIGINT) AS value,
               t.campaign_created_ts, t.cost
        FROM entries e JOIN touches t ON e.lead_id = t.lead_id
        WHERE e.mql_ts IS NOT NULL
    ) x
)
SELECT lead_id, campaign_id, person_id, opp_id, campaign_type, activity_type, activity_id, activity_ts, first_name, last_name, email, organization, account_group, event_name, event_type, start_ts, value, campaign_created_ts, unit_cost FROM rows_
