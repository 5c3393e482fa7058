-- Status, quotes, signing and products of every opportunity, with dates as text.
SELECT o.opp_id, o.opp_name, o.account_name, o.region, o.booking, s.event_name AS status,
       strftime(CAST(o.created_ts AS DATE), '%m/%d/%Y') AS created_date,
       strftime(CAST(o.closed_ts AS DATE), '%m/%d/%Y') AS closed_date,
       q.value AS quotes, strftime(c.end_date, '%m/%d/%Y') AS signed_date, c.value AS days_to_sign,
       nullif(p.level1, '') AS level1, nullif(p.level2, '') AS level2,
       nullif(p.level3, '') AS level3, nullif(p.level4, '') AS level4
FROM opportunities o
LEFT JOIN @current_status s ON s.opp_id = o.opp_id
LEFT JOIN @quotes_per_opportunity q ON q.opp_id = o.opp_id
LEFT JOIN @create_to_sign_time c ON c.opp_id = o.opp_id
LEFT JOIN @product_rollup p ON p.opp_id = o.opp_id
