-- Opportunities and bookings of every manager above the owners, one row per opportunity and manager before summing.
WITH chains AS (
    SELECT DISTINCT user_id, unnest([level_0, level_1, level_2, level_3, level_4, level_5, level_6, level_7, level_8,
                                     level_9, level_10, level_11, level_12, level_13, level_14, level_15]) AS manager_id
    FROM users
),
names AS (SELECT employee_id, arg_min(user_name, user_id) AS user_name FROM users GROUP BY employee_id)
SELECT c.manager_id, any_value(n.user_name) AS manager_name, count(DISTINCT o.owner_id) AS owners, count(*) AS opportunities,
       CAST(coalesce(sum(o.booking) FILTER (o.stage IN ('2 Solve', '3 Propose', '4 Negotiate')), 0) AS DECIMAL(18, 2)) AS open_booking,
       CAST(coalesce(sum(o.booking) FILTER (o.stage = '5 Closed Won'), 0) AS DECIMAL(18, 2)) AS won_booking
FROM opportunities o JOIN chains c ON c.user_id = o.owner_id LEFT JOIN names n ON n.employee_id = c.manager_id
WHERE c.manager_id IS NOT NULL
GROUP BY c.manager_id
