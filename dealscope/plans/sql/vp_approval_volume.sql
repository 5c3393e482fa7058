-- VP approval milestone rows per opportunity and day.
SELECT opp_id, 'VPAPPROVAL_VOL' AS event_name, 'ROLLING' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(milestone_ts AS DATE) AS end_date, count(*) AS value
FROM milestones
WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL AND replace(milestone_id, ',', '') IN ('10251070', '10301070')
GROUP BY opp_id, CAST(milestone_ts AS DATE)
