-- Products whose recurring and one-time charges both range by more than 3.
SELECT product_code,
       CAST(sum(recurring) AS DECIMAL(18, 2)) AS recurring_sum, CAST(min(recurring) AS DECIMAL(18, 2)) AS recurring_min,
       CAST(max(recurring) AS DECIMAL(18, 2)) AS recurring_max,
       CAST(sum(one_time) AS DECIMAL(18, 2)) AS one_time_sum, CAST(min(one_time) AS DECIMAL(18, 2)) AS one_time_min,
       CAST(max(one_time) AS DECIMAL(18, 2)) AS one_time_max
FROM price_lines GROUP BY product_code
HAVING max(recurring) - min(recurring) > 3 AND max(one_time) - min(one_time) > 3
