-- Opportunities with a contract-signed milestone.
SELECT DISTINCT opp_id, TRUE AS flag FROM milestones
WHERE opp_id IS NOT NULL AND replace(milestone_id, ',', '') = '10601020'
