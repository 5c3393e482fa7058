-- Each lead's first MQL, SAL and SQL times from its status changes.
WITH entries AS (
    SELECT lead_id,
           min(changed_ts) FILTER (WHERE new_value IN ('Marketing Qualified Lead', 'Connected-Still Qualifying',
                                   'Outreach Made-Pending Response', 'Qualified', 'Disqualified')) AS mql_ts,
           min(changed_ts) FILTER (WHERE changed_by IS NOT NULL AND changed_by NOT BETWEEN 700000 AND 700039) AS sal_ts,
           min(changed_ts) FILTER (WHERE new_value = 'Qualified') AS sql_ts
    FROM lead_history
    WHERE field = 'Status' AND lead_id IS NOT NULL AND changed_ts IS NOT NULL
    GROUP BY lead_id
)
SELECT * FROM entries WHERE mql_ts IS NOT NULL OR sal_ts IS NOT NULL OR sql_ts IS NOT NULL
