-- Custom VP approval milestone rows per opportunity.
SELECT opp_id, count(*) AS n FROM milestones
WHERE opp_id IS NOT NULL AND replace(milestone_id, ',', '') = '10301070'
GROUP BY opp_id
