-- Every opportunity of the stage history, flagged if the pricing desk filed a form.
WITH o AS (SELECT DISTINCT opp_id FROM stage_history WHERE opp_id IS NOT NULL),
f AS (SELECT DISTINCT opp_id FROM team_forms WHERE team IN ('PCM') AND opp_id IS NOT NULL)
SELECT o.opp_id, f.opp_id IS NOT NULL AS flag FROM o LEFT JOIN f ON o.opp_id = f.opp_id
