-- Stage of every opportunity at every week end, against the week before.
WITH h AS (SELECT * FROM stage_history WHERE changed_ts IS NOT NULL),
edge AS (
    SELECT to_timestamp(ceil((epoch(min(changed_ts)) - 259200) / 604800) * 604800 + 259200) AS lo,
           to_timestamp(ceil((epoch(max(changed_ts)) - 259200) / 604800) * 604800 + 259200) AS hi FROM h
),
weeks AS (SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS w FROM edge),
stood AS (
    SELECT w, opp_id, arg_max(coalesce(stage, '(none)'), (changed_ts, history_id)) AS stage
    FROM weeks JOIN h ON changed_ts <= w AND opp_id IS NOT NULL GROUP BY w, opp_id
),
both_weeks AS (
    SELECT coalesce(a.w, b.w + INTERVAL 7 DAY) AS w, coalesce(a.opp_id, b.opp_id) AS opp_id, a.stage AS now, b.stage AS was
    FROM stood a FULL JOIN stood b ON b.w + INTERVAL 7 DAY = a.w AND b.opp_id = a.opp_id
),
flows AS (
    SELECT w, opp_id, now AS stage, 1 AS here, CASE WHEN was IS DISTINCT FROM now THEN 1 ELSE 0 END AS entered, 0 AS gone FROM both_weeks WHERE now IS NOT NULL
    UNION ALL
    SELECT w, opp_id, was, 0, 0, 1 FROM both_weeks WHERE was IS NOT NULL AND was IS DISTINCT FROM now AND w <= (SELECT hi FROM edge)
)
SELECT CAST(w AS DATE) AS week, nullif(f.stage, '(none)') AS stage, CAST(sum(here) AS BIGINT) AS in_stage,
       CAST(coalesce(sum(o.booking) FILTER (here = 1), 0) AS DECIMAL(18, 2)) AS booking,
       CAST(sum(entered) AS BIGINT) AS entered, CAST(sum(gone) AS BIGINT) AS left_stage
FROM flows f LEFT JOIN opportunities o ON o.opp_id = f.opp_id
GROUP BY 1, 2
