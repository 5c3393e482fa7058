-- Typed milestone rows from the pipe export: 14 fields, header lines skipped.
WITH l AS (
    SELECT line_id, file_name, line_no, line, string_split(line, '|') AS raw
    FROM landing_lines WHERE feed = 'milestones'
),
t AS (SELECT *, list_transform(raw, lambda x: nullif(trim(replace(x, '"', '')), '')) AS f, len(raw) AS n FROM l),
ok AS (SELECT * FROM t WHERE f[1] IS DISTINCT FROM 'Quote_id' AND n = 14)
SELECT line_id,
       TRY_CAST(f[1] AS BIGINT) AS quote_id, TRY_CAST(f[2] AS INTEGER) AS quote_version,
       coalesce(
        try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[3], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[3], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%f'),
        try_strptime(f[3], '%m/%d/%Y %H:%M:%S'), try_strptime(f[3], '%m/%d/%Y'), try_strptime(f[3], '%Y-%m-%d'),
        CASE WHEN regexp_full_match(f[3], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(substr(f[3], 1, 7) || '20' || substr(f[3], 8, 2), '%d-%b-%Y') END) AS quote_created_ts,
       f[4] AS quote_type, coalesce(
        try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[5], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[5], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%f'),
        try_strptime(f[5], '%m/%d/%Y %H:%M:%S'), try_strptime(f[5], '%m/%d/%Y'), try_strptime(f[5], '%Y-%m-%d'),
        CASE WHEN regexp_full_match(f[5], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(substr(f[5], 1, 7) || '20' || substr(f[5], 8, 2), '%d-%b-%Y') END) AS linked_ts, TRY_CAST(f[6] AS BIGINT) AS base_quote_id,
       coalesce(
        try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[7], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[7], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%f'),
        try_strptime(f[7], '%m/%d/%Y %H:%M:%S'), try_strptime(f[7], '%m/%d/%Y'), try_strptime(f[7], '%Y-%m-%d'),
        CASE WHEN regexp_full_match(f[7], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(substr(f[7], 1, 7) || '20' || substr(f[7], 8, 2), '%d-%b-%Y') END) AS opp_created_ts,
       f[8] AS opp_long_id, TRY_CAST(f[9] AS BIGINT) AS opp_id, f[10] AS opp_name, f[11] AS account_name,
       coalesce(
        try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[12], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[12], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%f'),
        try_strptime(f[12], '%m/%d/%Y %H:%M:%S'), try_strptime(f[12], '%m/%d/%Y'), try_strptime(f[12], '%Y-%m-%d'),
        CASE WHEN regexp_full_match(f[12], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(substr(f[12], 1, 7) || '20' || substr(f[12], 8, 2), '%d-%b-%Y') END) AS milestone_ts,
       replace(f[13], ',', '') AS milestone_id, f[14] AS milestone_desc
FROM ok
