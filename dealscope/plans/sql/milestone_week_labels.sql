-- Week bounds and US week labels of every milestone date.
WITH d AS (SELECT DISTINCT CAST(milestone_ts AS DATE) AS d FROM milestones WHERE milestone_ts IS NOT NULL),
b AS (SELECT d, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS sb FROM d),
l AS (SELECT d, sb, CAST((dayofyear(sb + 6) - 1) // 7 + 1 AS INTEGER) AS week_no FROM b)
SELECT d, sb AS sunday_before,
       CASE WHEN dayofweek(d) = 0 THEN d ELSE CAST(sb + 7 AS DATE) END AS sunday_on_after,
       CAST(sb + 7 AS DATE) AS sunday_after,
       week_no, week_no || '_' || year(d) AS label_u, week_no || '-' || year(d) AS label_h
FROM l
