-- Stage history rows of account 2000007's opportunities.
SELECT * FROM stage_history WHERE opp_id IN (SELECT opp_id FROM opportunities WHERE account_id = 2000007)
