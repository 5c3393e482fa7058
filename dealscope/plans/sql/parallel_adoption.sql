-- Base-quote milestone rows per opportunity long id.
SELECT opp_long_id, count(*) AS n, TRUE AS flag FROM milestones
WHERE quote_type = 'Base Quote' AND opp_long_id IS NOT NULL GROUP BY opp_long_id
