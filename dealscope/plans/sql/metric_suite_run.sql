-- Bag union of every nightly metric as one fact table.
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- APPROVAL_TIME: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10301130') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10601010') GROUP BY opp_id)
SELECT s.opp_id, 'APPROVAL_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS approval_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- EVAL_TIME: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10501010') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10501070', '10501080', '10501090') GROUP BY opp_id)
SELECT s.opp_id, 'EVAL_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS credit_check_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- PCM_ENGAGED_QUOTE: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10251109', '10251110', '10301109', '10301110') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10251112', '10301112') GROUP BY opp_id)
SELECT s.opp_id, 'PCM_ENGAGED_QUOTE' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS pricing_desk_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- PRICE_CONTRACT_SIGN: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10301050') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10601020') GROUP BY opp_id)
SELECT s.opp_id, 'PRICE_CONTRACT_SIGN' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS price_to_sign_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- PRICE_NEG_TIME: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10001010', '10001088', '10001410') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10301130') GROUP BY opp_id)
SELECT s.opp_id, 'PRICE_NEG_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS negotiation_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- VP_APPROVAL: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10251060', '10301060') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10251070', '10301070') GROUP BY opp_id)
SELECT s.opp_id, 'VP_APPROVAL' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS vp_approval_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- CONFIG_TIME: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10001010', '10001088', '10001410') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10301010') GROUP BY opp_id)
SELECT s.opp_id, 'CONFIG_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS config_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- CONTRACTING_TIME: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10601013', '10601015') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10601020') GROUP BY opp_id)
SELECT s.opp_id, 'CONTRACTING_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS contracting_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- ECS_TIME: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10401005') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10401030', '10401035', '10401040', '10401050', '10401060', '10401070') GROUP BY opp_id)
SELECT s.opp_id, 'ECS_TIME' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS export_check_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- INITIAL_DRAFT_CONTRACT: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10001010', '10001088', '10001410') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10601012') GROUP BY opp_id)
SELECT s.opp_id, 'INITIAL_DRAFT_CONTRACT' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS initial_draft_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- QUOTE_PRICED: earliest start milestone to latest end milestone per opportunity.
WITH m AS (
    SELECT opp_id, milestone_ts AS ts, replace(milestone_id, ',', '') AS code
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
),
s AS (SELECT opp_id, min(ts) AS st FROM m WHERE code IN ('10001010', '10001088', '10001410') GROUP BY opp_id),
e AS (SELECT opp_id, max(ts) AS en FROM m WHERE code IN ('10301050') GROUP BY opp_id)
SELECT s.opp_id, 'QUOTE_PRICED' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS quote_priced_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Opportunity creation to the latest contract-signed milestone.
WITH m AS (SELECT * FROM milestones WHERE opp_id IS NOT NULL),
s AS (SELECT opp_id, min(opp_created_ts) AS st FROM m GROUP BY opp_id),
e AS (SELECT opp_id, max(milestone_ts) AS en FROM m WHERE replace(milestone_id, ',', '') = '10601020' GROUP BY opp_id)
SELECT s.opp_id, 'OPP_CONTRACT_SIGN' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN datediff('day', CAST(st AS DATE), CAST(en AS DATE)) = 0 THEN 1 ELSE datediff('day', CAST(st AS DATE), CAST(en AS DATE)) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
WHERE st IS NOT NULL AND en IS NOT NULL
) AS create_to_sign_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Stage history: earliest start row to the latest 2 Solve row, whole days.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
s AS (SELECT opp_id, min(changed_ts) AS st FROM h GROUP BY opp_id),
e AS (SELECT opp_id, max(changed_ts) AS en FROM h WHERE stage = '2 Solve' GROUP BY opp_id)
SELECT s.opp_id, 'OPP_DESIGN' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS create_to_design_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Stage history: earliest start row to the latest 1 Qualify row, whole days.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
s AS (SELECT opp_id, min(changed_ts) AS st FROM h GROUP BY opp_id),
e AS (SELECT opp_id, max(changed_ts) AS en FROM h WHERE stage = '1 Qualify' GROUP BY opp_id)
SELECT s.opp_id, 'OPP_STAGE0' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS stage0_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Stage history: earliest start row to the latest 2 Solve row, whole days.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
s AS (SELECT opp_id, min(changed_ts) AS st FROM h WHERE stage = '1 Qualify' GROUP BY opp_id),
e AS (SELECT opp_id, max(changed_ts) AS en FROM h WHERE stage = '2 Solve' GROUP BY opp_id)
SELECT s.opp_id, 'OPP_STAGE1' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS stage1_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Midnight of the first quote creation date to the latest Solve stage time.
WITH s AS (
    SELECT opp_id, CAST(CAST(min(milestone_ts) AS DATE) AS TIMESTAMPTZ) AS st
    FROM milestones
    WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL
      AND replace(milestone_id, ',', '') IN ('10001010', '10001088', '10001410')
    GROUP BY opp_id
),
e AS (
    SELECT opp_id, max(changed_ts) AS en FROM stage_history
    WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL AND stage = '2 Solve'
    GROUP BY opp_id
)
SELECT s.opp_id, 'DESIGN_QUOTE' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date, CASE WHEN epoch_us(en) = epoch_us(st) THEN 1 ELSE CAST(trunc((epoch_us(en) - epoch_us(st)) / 86400000000.0) AS BIGINT) END AS value
FROM s JOIN e ON s.opp_id = e.opp_id
) AS quote_to_design_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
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
) AS design_start_lag
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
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
) AS design_team_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Per quote: first to last approval or download event, never below 0 days.
WITH c AS (
    SELECT quote_id, min(modified_ts) AS st, max(modified_ts) AS en FROM contract_log
    WHERE quote_id IS NOT NULL AND modified_ts IS NOT NULL
      AND modification IN ('Amendment Status updated to CD-Approved', 'Amendment Status updated to Downloaded')
    GROUP BY quote_id
),
pairs AS (SELECT DISTINCT opp_id, quote_id FROM milestones WHERE opp_id IS NOT NULL AND quote_id IS NOT NULL)
SELECT p.opp_id, c.quote_id, 'CONTRACT_EXECUTION' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       greatest(datediff('day', CAST(st AS DATE), CAST(en AS DATE)), 0) AS value
FROM c JOIN pairs p ON c.quote_id = p.quote_id
) AS contract_execution_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Per quote: association at version 0 to the final download, never below 0 days.
WITH c AS (SELECT * FROM contract_log WHERE quote_id IS NOT NULL AND modified_ts IS NOT NULL),
s AS (SELECT quote_id, min(modified_ts) AS st FROM c WHERE event = 'Quote-Association' AND quote_version = 0 GROUP BY quote_id),
e AS (
    SELECT quote_id, max(modified_ts) AS en FROM c
    WHERE event = 'Status Update' AND modification = 'Amendment Status updated to Downloaded' GROUP BY quote_id
),
pairs AS (SELECT DISTINCT opp_id, quote_id FROM milestones WHERE opp_id IS NOT NULL AND quote_id IS NOT NULL)
SELECT p.opp_id, s.quote_id, 'FINAL_CONTRACT_GENERATION' AS event_name, 'ROLLING' AS event_type,
       CAST(st AS DATE) AS start_date, CAST(en AS DATE) AS end_date,
       greatest(datediff('day', CAST(st AS DATE), CAST(en AS DATE)), 0) AS value
FROM s JOIN e ON s.quote_id = e.quote_id JOIN pairs p ON s.quote_id = p.quote_id
) AS final_contract_time
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Distinct quotes per opportunity, dated at its first milestone.
SELECT opp_id, 'NO_OF_QUOTES' AS event_name, 'ROLLING' AS event_type,
       CAST(min(milestone_ts) AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date,
       count(DISTINCT quote_id) AS value
FROM milestones WHERE opp_id IS NOT NULL GROUP BY opp_id
) AS quotes_per_opportunity
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- VP approval milestone rows per opportunity and day.
SELECT opp_id, 'VPAPPROVAL_VOL' AS event_name, 'ROLLING' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(milestone_ts AS DATE) AS end_date, count(*) AS value
FROM milestones
WHERE opp_id IS NOT NULL AND milestone_ts IS NOT NULL AND replace(milestone_id, ',', '') IN ('10251070', '10301070')
GROUP BY opp_id, CAST(milestone_ts AS DATE)
) AS vp_approval_volume
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Draft-contract milestone rows (10601013) per active opportunity.
WITH active AS (
    SELECT DISTINCT opp_id FROM opportunities
    WHERE stage IN ('2 Solve', '3 Propose', '4 Negotiate', '5 Closed Won')
)
SELECT m.opp_id, 'DRAFT_WITH_PRICING_VOL' AS event_name, 'ROLLING' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, count(*) AS value
FROM milestones m
WHERE m.opp_id IN (SELECT opp_id FROM active) AND replace(m.milestone_id, ',', '') = '10601013'
GROUP BY m.opp_id
) AS draft_priced_volume
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Draft-contract milestone rows (10601012) per active opportunity.
WITH active AS (
    SELECT DISTINCT opp_id FROM opportunities
    WHERE stage IN ('2 Solve', '3 Propose', '4 Negotiate', '5 Closed Won')
)
SELECT m.opp_id, 'DRAFT_WITHOUT_PRICING_VOL' AS event_name, 'ROLLING' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, count(*) AS value
FROM milestones m
WHERE m.opp_id IN (SELECT opp_id FROM active) AND replace(m.milestone_id, ',', '') = '10601012'
GROUP BY m.opp_id
) AS draft_unpriced_volume
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Linked-quote rows per quote set (a NULL base id is one set), per opportunity.
WITH l AS (SELECT * FROM milestones WHERE opp_id IS NOT NULL AND quote_type = 'Linked Quote'),
n AS (SELECT opp_id, count(*) AS n FROM l GROUP BY opp_id),
d AS (SELECT opp_id, count(*) AS d FROM (SELECT DISTINCT opp_id, base_quote_id FROM l) GROUP BY opp_id)
SELECT n.opp_id, 'QUOTES_PER_MULTI_QUOTE' AS event_name, 'STATIC' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, CASE WHEN d = 0 THEN 0.0 ELSE floor(CAST(n AS DOUBLE) / CAST(d AS DOUBLE) * 100.0 + 0.5) / 100.0 END AS value
FROM n JOIN d ON n.opp_id = d.opp_id
) AS quotes_per_set
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Per quote set touched by the pricing desk: desk rows over linked rows, summed per ever-open opportunity.
WITH l AS (
    SELECT opp_id, base_quote_id,
           CASE WHEN replace(milestone_id, ',', '') IN ('10251109', '10251110', '10301109', '10301110') THEN 1 ELSE 0 END AS is_desk
    FROM milestones WHERE opp_id IS NOT NULL AND quote_type = 'Linked Quote'
),
sets AS (SELECT opp_id, base_quote_id, sum(is_desk) AS desk, count(*) AS linked FROM l GROUP BY opp_id, base_quote_id),
open_opps AS (SELECT DISTINCT opp_id FROM stage_history WHERE stage IN ('2 Solve', '3 Propose', '4 Negotiate'))
SELECT opp_id, 'MULTI_QUOTE_SET' AS event_name, 'ROLLING' AS event_type,
       CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date, sum(CASE WHEN linked = 0 THEN 0.0 ELSE floor(CAST(desk AS DOUBLE) / CAST(linked AS DOUBLE) * 100.0 + 0.5) / 100.0 END) AS value
FROM sets
WHERE desk >= 1 AND opp_id IN (SELECT opp_id FROM open_opps)
GROUP BY opp_id
) AS set_desk_share
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Site rows per linked quote, joined on the quote id only, dated at the link.
WITH l AS (
    SELECT line_id, file_name, line_no, line, string_split(line, '|') AS raw
    FROM landing_lines WHERE feed = 'sites'
),
t AS (SELECT *, list_transform(raw, lambda x: nullif(trim(x), '')) AS f, len(raw) AS n FROM l),
ok AS (SELECT * FROM t WHERE f[1] IS DISTINCT FROM 'QTE_ID' AND n = 18),
sites AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS quote_id, TRY_CAST(f[3] AS BIGINT) AS opp_id, TRY_CAST(f[7] AS BIGINT) AS site_id
    FROM ok
),
sc AS (
    SELECT opp_id AS site_opp_id, quote_id, count(*) AS site_count FROM sites
    WHERE quote_id IS NOT NULL AND site_id IS NOT NULL GROUP BY opp_id, quote_id
),
lq AS (
    SELECT opp_id, quote_id, CAST(min(linked_ts) AS DATE) AS start_date FROM milestones
    WHERE quote_type = 'Linked Quote' GROUP BY opp_id, quote_id
)
SELECT lq.opp_id, lq.quote_id, sc.site_opp_id, 'SITE_PER_MULTI_QUOTE' AS event_name, 'ROLLING' AS event_type,
       lq.start_date, CAST(NULL AS DATE) AS end_date, sc.site_count AS value
FROM lq JOIN sc ON lq.quote_id = sc.quote_id
) AS sites_per_linked_quote
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
-- Last real stage change after 2016-01-01, labelled by stage.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL AND changed_ts IS NOT NULL),
seq AS (
    SELECT *,
           lag(stage) OVER (PARTITION BY opp_id ORDER BY changed_ts, history_id) AS prev_stage,
           row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts, history_id) AS pos
    FROM h
),
kept AS (SELECT * FROM seq WHERE pos = 1 OR stage IS DISTINCT FROM prev_stage),
changes AS (
    SELECT *, lag(stage) OVER (PARTITION BY opp_id ORDER BY changed_ts, history_id) AS previous_stage,
           row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts DESC, history_id DESC) AS from_end
    FROM kept
)
SELECT opp_id,
       CASE stage WHEN '0 Identify' THEN 'IDENTIFY' WHEN '1 Qualify' THEN 'QUALIFY' WHEN '2 Solve' THEN 'SOLVE'
                  WHEN '3 Propose' THEN 'PROPOSE' WHEN '4 Negotiate' THEN 'NEGOTIATE'
                  WHEN '5 Closed Lost' THEN 'CLOSED_LOST' WHEN '5 Closed Won' THEN 'CLOSED_WON'
                  WHEN '5 Closed Disqualified' THEN 'CLOSED_DISQUALIFIED' ELSE 'Unknown' END AS event_name,
       'ROLLING' AS event_type, CAST(NULL AS DATE) AS start_date, CAST(changed_ts AS DATE) AS end_date,
       CAST(1 AS BIGINT) AS value
FROM changes
WHERE from_end = 1 AND changed_ts > TIMESTAMPTZ '2016-01-01 00:00:00+00'
) AS current_status
UNION ALL
SELECT opp_id, event_name, event_type, start_date, end_date, CAST(value AS DOUBLE) AS value FROM (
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
) AS sla_outcome
