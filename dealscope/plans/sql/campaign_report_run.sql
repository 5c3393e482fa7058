-- Funnel counts, won bookings and return of every campaign.
WITH i AS (SELECT campaign_id, count(*) AS n FROM @funnel_inquiries GROUP BY 1),
m AS (SELECT campaign_id, count(*) AS n FROM @funnel_marketing_qualified GROUP BY 1),
a AS (SELECT campaign_id, count(*) AS n FROM @funnel_sales_accepted GROUP BY 1),
q AS (SELECT campaign_id, count(*) AS n FROM @funnel_sales_qualified GROUP BY 1),
won AS (SELECT campaign_id, opp_id FROM @funnel_wins),
w AS (SELECT campaign_id, count(*) AS n FROM won GROUP BY 1),
b AS (
    SELECT campaign_id, sum(booking) AS booking
    FROM (SELECT DISTINCT campaign_id, opp_id FROM won) JOIN opportunities USING (opp_id) GROUP BY 1
),
r AS (
    SELECT c.campaign_id, c.campaign_type, c.cost, coalesce(i.n, 0) AS inquiries, coalesce(m.n, 0) AS mql, coalesce(a.n, 0) AS sal,
           coalesce(q.n, 0) AS sql, coalesce(w.n, 0) AS wins, CAST(coalesce(b.booking, 0) AS DECIMAL(18, 2)) AS won_booking
    FROM campaigns c LEFT JOIN i USING (campaign_id) LEFT JOIN m USING (campaign_id) LEFT JOIN a USING (campaign_id)
    LEFT JOIN q USING (campaign_id) LEFT JOIN w USING (campaign_id) LEFT JOIN b USING (campaign_id)
)
SELECT *, CAST(cost AS DOUBLE) / nullif(wins, 0) AS cost_per_win, CAST(won_booking AS DOUBLE) / nullif(CAST(cost AS DOUBLE), 0) AS return_ratio
FROM r
