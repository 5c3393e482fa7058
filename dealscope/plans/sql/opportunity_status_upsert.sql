-- Per opportunity and field, the value of the last update (by modified_ts then history_id) where it is non-null.
WITH h AS (SELECT * FROM stage_history WHERE opp_id IS NOT NULL),
o AS (SELECT DISTINCT opp_id FROM h)
SELECT o.opp_id,
       (SELECT arg_max(history_id, (modified_ts IS NOT NULL, modified_ts, history_id)) FROM h WHERE h.opp_id = o.opp_id AND history_id IS NOT NULL) AS history_id,
       (SELECT arg_max(stage, (modified_ts IS NOT NULL, modified_ts, history_id)) FROM h WHERE h.opp_id = o.opp_id AND stage IS NOT NULL) AS stage,
       (SELECT arg_max(changed_ts, (modified_ts IS NOT NULL, modified_ts, history_id)) FROM h WHERE h.opp_id = o.opp_id AND changed_ts IS NOT NULL) AS changed_ts,
       (SELECT arg_max(modified_ts, (modified_ts IS NOT NULL, modified_ts, history_id)) FROM h WHERE h.opp_id = o.opp_id AND modified_ts IS NOT NULL) AS modified_ts
FROM o
