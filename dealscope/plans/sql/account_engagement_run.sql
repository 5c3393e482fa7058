-- Contacts matched by company name, and their touches, beside each account's open bookings.
WITH names AS (
    SELECT DISTINCT account_id, lower(trim(regexp_replace(account_name, '[ \t\r\n]+', ' ', 'g'))) AS name FROM opportunities
),
contacts AS (
    SELECT DISTINCT n.account_id, p.person_id
    FROM names n JOIN people p ON n.name = lower(trim(regexp_replace(p.organization, '[ \t\r\n]+', ' ', 'g'))) AND n.name <> ''
),
engaged AS (
    SELECT c.account_id, count(DISTINCT c.person_id) AS contacts, count(DISTINCT a.activity_id) AS touches, max(a.activity_ts) AS last_touch_ts
    FROM contacts c LEFT JOIN activities a ON a.person_id = c.person_id GROUP BY 1
),
accounts AS (
    SELECT account_id, count(*) FILTER (stage IN ('2 Solve', '3 Propose', '4 Negotiate')) AS open_opportunities,
           CAST(coalesce(sum(booking) FILTER (stage IN ('2 Solve', '3 Propose', '4 Negotiate')), 0) AS DECIMAL(18, 2)) AS open_booking
    FROM opportunities GROUP BY 1
)
SELECT a.account_id, a.open_opportunities, a.open_booking, coalesce(e.contacts, 0) AS contacts, coalesce(e.touches, 0) AS touches, e.last_touch_ts
FROM accounts a LEFT JOIN engaged e ON e.account_id = a.account_id
