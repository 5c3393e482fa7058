-- Silences of more than 14 days of quotes that were not signed yet.
WITH counted AS (
    SELECT quote_id, milestone_ts, replace(milestone_id, ',', '') AS code, opp_id
    FROM milestones
    WHERE quote_id IS NOT NULL AND milestone_ts IS NOT NULL AND milestone_id IS NOT NULL
), quotes AS (
    SELECT quote_id, min(opp_id) AS opp_id, min(milestone_ts) FILTER (code = '10601020') AS signed_ts FROM counted GROUP BY quote_id
), points AS (
    SELECT quote_id, milestone_ts AS silent_since, max(code) AS last_code FROM counted GROUP BY ALL
), gaps AS (
    SELECT *, lead(silent_since) OVER (PARTITION BY quote_id ORDER BY silent_since) AS resumed_ts FROM points
), timed AS (
    SELECT *, epoch_us(coalesce(resumed_ts, (SELECT max(milestone_ts) FROM counted))) - epoch_us(silent_since) AS micros FROM gaps
)
SELECT quote_id, silent_since, opp_id, last_code, resumed_ts, micros // 86400000000 AS silent_days
FROM timed JOIN quotes USING (quote_id)
WHERE micros > 14 * 86400000000 AND (signed_ts IS NULL OR silent_since < signed_ts)
