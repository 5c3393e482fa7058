-- Per lead and status: first entry and total whole seconds spent in it.
WITH r AS (
    SELECT lead_id, new_value AS status, changed_ts,
           lead(changed_ts) OVER (PARTITION BY lead_id ORDER BY changed_ts, change_id) AS left_ts
    FROM lead_history
    WHERE field = 'Status' AND lead_id IS NOT NULL AND changed_ts IS NOT NULL AND new_value IS NOT NULL
)
SELECT lead_id, status, min(changed_ts) AS entered_ts,
       CAST(sum(CAST(trunc((epoch_us(left_ts) - epoch_us(changed_ts)) / 1000000.0) AS BIGINT)) AS BIGINT) AS dwell_seconds
FROM r GROUP BY lead_id, status
