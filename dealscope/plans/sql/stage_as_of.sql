-- Each opportunity's stage row as of 2017-12-31 23:59:59.
SELECT opp_id, history_id, changed_ts, stage FROM (
    SELECT *, row_number() OVER (PARTITION BY opp_id ORDER BY changed_ts DESC, history_id DESC) AS rn
    FROM stage_history
    WHERE opp_id IS NOT NULL AND changed_ts <= TIMESTAMPTZ '2017-12-31 23:59:59+00'
) WHERE rn = 1
