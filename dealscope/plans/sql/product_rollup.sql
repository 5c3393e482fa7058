-- Sorted distinct products per hierarchy level, per opportunity.
SELECT opp_id,
       coalesce(array_to_string(list_sort(list_distinct(list(level1))), ';'), '') AS level1,
       coalesce(array_to_string(list_sort(list_distinct(list(level2))), ';'), '') AS level2,
       coalesce(array_to_string(list_sort(list_distinct(list(level3))), ';'), '') AS level3,
       coalesce(array_to_string(list_sort(list_distinct(list(level4))), ';'), '') AS level4
FROM price_lines WHERE opp_id IS NOT NULL GROUP BY opp_id
