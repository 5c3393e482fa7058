-- Director rows: 22 tokens, the last two rejoined as 'First Last'.
WITH l AS (
    SELECT line_id, file_name, line_no, line, string_split(line, ',') AS raw
    FROM landing_lines WHERE feed = 'directors'
),
t AS (SELECT *, list_transform(raw, lambda x: nullif(trim(x), '')) AS f, len(raw) AS n FROM l),
ok AS (SELECT * FROM t WHERE f[1] IS DISTINCT FROM 'Id' AND n = 22),
directors AS (
    SELECT line_id, f[1] AS director_record_id, f[2] AS owner_ref,
           CASE lower(f[3]) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_deleted,
           f[4] AS name, coalesce(
        try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[5], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[5], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[5], '%Y-%m-%dT%H:%M:%S.%f')) AS created_ts, f[6] AS created_by,
           coalesce(
        try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[7], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[7], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[7], '%Y-%m-%dT%H:%M:%S.%f')) AS modified_ts, f[8] AS modified_by,
           coalesce(
        try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[9], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[9], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[9], '%Y-%m-%dT%H:%M:%S.%f')) AS system_ts, coalesce(
        try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[10], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[10], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[10], '%Y-%m-%dT%H:%M:%S.%f')) AS activity_ts,
           coalesce(
        try_strptime(f[11], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[11], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[11], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[11], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[11], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[11], '%Y-%m-%dT%H:%M:%S.%f')) AS viewed_ts, coalesce(
        try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f[12], '%Y-%m-%dT%H:%M:%SZ'),
        try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(f[12], '%Y-%m-%dT%H:%M:%S'),
        try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(f[12], '%Y-%m-%dT%H:%M:%S.%f')) AS referenced_ts,
           f[13] AS director_name, f[14] AS staff_id, f[15] AS group_vp, f[16] AS region_vp, f[17] AS senior_vp,
           f[18] AS group_vp_user, f[19] AS region_vp_user, f[20] AS senior_vp_user,
           nullif(trim(coalesce(f[22], '') || ' ' || coalesce(f[21], '')), '') AS zone_vp_user
    FROM ok
)
SELECT * FROM directors
