-- Each lead person's latest activity in a typed campaign.
WITH typed AS (SELECT * FROM campaigns WHERE campaign_type IS NOT NULL),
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
)
SELECT * FROM touches
