-- The nightly suite's facts per metric, region and month.
SELECT f.event_name, o.region, CAST(date_trunc('month', coalesce(f.end_date, f.start_date)) AS DATE) AS month, count(*) AS n,
       count(DISTINCT f.opp_id) AS opportunities, avg(f.value) AS mean_value, min(f.value) AS min_value, max(f.value) AS max_value
FROM @metric_suite_run f LEFT JOIN opportunities o ON o.opp_id = f.opp_id
GROUP BY 1, 2, 3
