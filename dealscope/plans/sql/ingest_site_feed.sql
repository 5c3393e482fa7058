-- Six of the 18 site fields; rows without quote or site id dropped.
WITH l AS (
    SELECT line_id, file_name, line_no, line, string_split(line, '|') AS raw
    FROM landing_lines WHERE feed = 'sites'
),
t AS (SELECT *, list_transform(raw, lambda x: nullif(trim(x), '')) AS f, len(raw) AS n FROM l),
ok AS (SELECT * FROM t WHERE f[1] IS DISTINCT FROM 'QTE_ID' AND n = 18),
typed AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS quote_id, TRY_CAST(f[2] AS INTEGER) AS quote_version,
           TRY_CAST(f[3] AS BIGINT) AS opp_id, TRY_CAST(f[7] AS BIGINT) AS site_id, f[8] AS site_name,
           coalesce(
        try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[9], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[9], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%f'),
        try_strptime(f[9], '%m/%d/%Y %H:%M:%S'), try_strptime(f[9], '%m/%d/%Y'), try_strptime(f[9], '%Y-%m-%d'),
        CASE WHEN regexp_full_match(f[9], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
             THEN try_strptime(substr(f[9], 1, 7) || '20' || substr(f[9], 8, 2), '%d-%b-%Y') END) AS created_ts
    FROM ok
)
SELECT * FROM typed WHERE quote_id IS NOT NULL AND site_id IS NOT NULL
