-- Latest Solve stage time to the earliest design record creation.
WITH l AS (
    SELECT line_id, file_name, line_no, line, string_split(line, ',') AS raw
    FROM landing_lines WHERE feed = 'designs'
),
t AS (SELECT *, list_transform(raw, lambda x: nullif(trim(replace(x, '"', '')), '')) AS f, len(raw) AS n FROM l),
ok AS (SELECT * FROM t WHERE f[1] IS DISTINCT FROM 'Id' AND n = 10),
designs AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS change_id, f[2] AS design_id, f[3] AS field,
           f[4] AS old_value, f[5] AS new_value, coalesce(
        try_strptime(f[6], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[6], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[6], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[6], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[6], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[6], '%Y-%m-%dT%H:%M:%S.%f'),
        try_strptime(f[6], '%m/%d/%Y %H:%M:%S'), try_strptime(f[6], '%m/%d/%Y'), try_strptime(f[6], '%Y-%m-%d'),
        CASE WHEN regexp_full_match(f[6], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(substr(f[6], 1, 7) || '20' || substr(f[6], 8, 2), '%d-%b-%Y') END) AS changed_ts,
           TRY_CAST(f[7] AS BIGINT) AS opp_id, f[8] AS status, f[9] AS application_id,
           coalesce(
        try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[10], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[10], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%f'),
        try_strptime(f[10], '%m/%d/%Y %H:%M:%S'), try_strptime(f[10], '%m/%d/%Y'), try_strptime(f[10], '%Y-%m-%d'),
        CASE WHEN regexp_full_match(f[10], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(substr(f[10], 1, 7) || '20' || substr(f[10], 8, 2), '%d-%b-%Y') END) AS design_created_ts
    FROM ok
),
s AS (
    SELECT opp_id, max(changed_ts) AS st FROM stage_history
    WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL AND stage = '2 Solve' GROUP BY opp_id
),
e AS (
    SELECT opp_id, CAST(min(design_created_ts) AS TIMESTAMPTZ) AS en FROM designs
    WHERE opp_id IS NOT NULL AND design_created_ts IS NOT NULL GROUP BY opp_id
)
SELECT s.opp_id, 'DESIGN_VISESTART' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
