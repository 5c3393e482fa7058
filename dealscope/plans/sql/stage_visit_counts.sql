-- History rows per opportunity and stage, with the opportunity's total.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL),
per AS (SELECT opp_id, stage, count(*) AS n FROM h GROUP BY opp_id, stage),
tot AS (SELECT opp_id, count(*) AS total FROM h GROUP BY opp_id)
SELECT per.opp_id, per.stage, per.n, tot.total FROM per JOIN tot ON per.opp_id = tot.opp_id
