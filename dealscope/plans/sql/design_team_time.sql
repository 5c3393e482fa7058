-- Latest design-architect release on an open opportunity: form creation to release.
WITH r AS (
    SELECT opp_id, form_ts, changed_ts,
           row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts DESC, change_id DESC) AS rn
    FROM team_forms
    WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL AND team = 'DA'
      AND new_value = 'Release to Sales/Pricing' AND stage IN ('2 Solve', '3 Propose', '4 Negotiate')
)
SELECT opp_id, 'DA_ENGAGED_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(form_ts AS DATE) AS start_date, CAST(changed_ts AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(form_ts AS DATE), CAST(changed_ts AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(form_ts AS DATE), CAST(changed_ts AS DATE)) END AS value
FROM r WHERE rn = 1 AND form_ts IS NOT NULL
