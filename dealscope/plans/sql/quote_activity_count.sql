-- Milestone rows per opportunity.
SELECT opp_id, count(*) AS n FROM milestones WHERE opp_id IS NOT NULL GROUP BY opp_id
