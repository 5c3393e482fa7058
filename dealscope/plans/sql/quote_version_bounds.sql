-- First and last milestone (time, then code) of each quote version.
WITH bounds AS (
    SELECT quote_id, quote_version,
           first(milestone_ts ORDER BY milestone_ts, code NULLS FIRST) AS first_ts,
           first(code ORDER BY milestone_ts, code NULLS FIRST) AS first_code,
           first(milestone_ts ORDER BY milestone_ts DESC, code DESC NULLS LAST) AS last_ts,
           first(code ORDER BY milestone_ts DESC, code DESC NULLS LAST) AS last_code
    FROM (
        SELECT quote_id, quote_version, milestone_ts, replace(milestone_id, ',', '') AS code FROM milestones
        WHERE quote_id IS NOT NULL AND quote_version IS NOT NULL AND milestone_ts IS NOT NULL
    ) GROUP BY quote_id, quote_version
)
SELECT * FROM bounds
