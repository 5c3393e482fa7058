-- Completed support requests classed by completion date against due date.
WITH r AS (
    SELECT DISTINCT opp_id,
           CASE WHEN CAST(due_ts AS DATE) > CAST(completed_ts AS DATE) THEN 'GSAT_BEFORE'
                WHEN CAST(due_ts AS DATE) < CAST(completed_ts AS DATE) THEN 'GSAT_AFTER'
                ELSE 'GSAT_ON_TIME' END AS event_name,
           completed_ts
    FROM support_requests WHERE due_ts IS NOT NULL AND completed_ts IS NOT NULL
)
SELECT opp_id, event_name, 'STATIC' AS event_type, CAST(NULL AS DATE) AS start_date,
       CAST(completed_ts AS DATE) AS end_date, CAST(1 AS BIGINT) AS value
FROM r
