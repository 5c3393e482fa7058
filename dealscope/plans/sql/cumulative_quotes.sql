-- Per Sunday from 2017-01-01 to 2018-12-30: created-quote rows dated on or before it.
WITH sundays AS (SELECT CAST(s AS DATE) AS s FROM range(DATE '2017-01-01', DATE '2018-12-31', INTERVAL 7 DAY) AS r(s)),
q AS (
    SELECT opp_id, CAST(milestone_ts AS DATE) AS d FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL AND replace(milestone_id, ',', '') = '10001010'
)
SELECT q.opp_id, sundays.s AS week, count(*) AS n
FROM sundays JOIN q ON q.d <= sundays.s
GROUP BY q.opp_id, sundays.s
