-- Every distinct activity in a typed campaign as an inquiry.
WITH inquiries AS (
    SELECT CAST(NULL AS BIGINT) AS lead_id, a.campaign_id, a.person_id, CAST(NULL AS BIGINT) AS opp_id,
           c.campaign_type, a.activity_type, a.activity_id, a.activity_ts,
           p.first_name, p.last_name, p.email, p.organization, p.account_group,
           'Inquiry' AS event_name, 'ROLLING' AS event_type, a.activity_ts AS start_ts, CAST(1 AS BIGINT) AS value,
           CAST(NULL AS TIMESTAMPTZ) AS campaign_created_ts, CAST(NULL AS DOUBLE) AS unit_cost
    FROM (SELECT DISTINCT * FROM activities) a
    JOIN campaigns c ON a.campaign_id = c.campaign_id AND c.campaign_type IS NOT NULL
    LEFT JOIN people p ON a.person_id = p.person_id
)
SELECT * FROM inquiries
