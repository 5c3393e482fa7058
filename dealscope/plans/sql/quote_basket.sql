-- Products, countries, sites and charges per quote version, with its milestone bounds.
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
),
basket AS (
    SELECT quote_id, quote_version,
           list_sort(list_distinct(list(product_code))) AS products,
           list_sort(list_distinct(list(country))) AS countries,
           count(DISTINCT site_id) AS site_count,
           CAST(sum(recurring) AS DECIMAL(18, 2)) AS recurring, CAST(sum(one_time) AS DECIMAL(18, 2)) AS one_time
    FROM price_lines WHERE quote_id IS NOT NULL AND quote_version IS NOT NULL GROUP BY quote_id, quote_version
)
SELECT b.*, x.first_ts, x.first_code, x.last_ts, x.last_code
FROM basket b JOIN bounds x ON b.quote_id = x.quote_id AND b.quote_version = x.quote_version
