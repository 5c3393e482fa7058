-- Rows that a join on each key would lose.
SELECT 'milestones.opp_id' AS link, count(*) AS total_rows, count(*) - count(opp_id) AS null_keys,
       count(*) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT opp_id) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_keys
FROM milestones
UNION ALL
SELECT 'stage_history.opp_id' AS link, count(*) AS total_rows, count(*) - count(opp_id) AS null_keys,
       count(*) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT opp_id) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_keys
FROM stage_history
UNION ALL
SELECT 'team_forms.opp_id' AS link, count(*) AS total_rows, count(*) - count(opp_id) AS null_keys,
       count(*) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT opp_id) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_keys
FROM team_forms
UNION ALL
SELECT 'support_requests.opp_id' AS link, count(*) AS total_rows, count(*) - count(opp_id) AS null_keys,
       count(*) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT opp_id) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_keys
FROM support_requests
UNION ALL
SELECT 'price_lines.opp_id' AS link, count(*) AS total_rows, count(*) - count(opp_id) AS null_keys,
       count(*) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT opp_id) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_keys
FROM price_lines
UNION ALL
SELECT 'people.opp_id' AS link, count(*) AS total_rows, count(*) - count(opp_id) AS null_keys,
       count(*) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT opp_id) FILTER (opp_id NOT IN (SELECT opp_id FROM opportunities WHERE opp_id IS NOT NULL)) AS unmatched_keys
FROM people
UNION ALL
SELECT 'price_lines.quote_id' AS link, count(*) AS total_rows, count(*) - count(quote_id) AS null_keys,
       count(*) FILTER (quote_id NOT IN (SELECT quote_id FROM milestones WHERE quote_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT quote_id) FILTER (quote_id NOT IN (SELECT quote_id FROM milestones WHERE quote_id IS NOT NULL)) AS unmatched_keys
FROM price_lines
UNION ALL
SELECT 'contract_log.quote_id' AS link, count(*) AS total_rows, count(*) - count(quote_id) AS null_keys,
       count(*) FILTER (quote_id NOT IN (SELECT quote_id FROM milestones WHERE quote_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT quote_id) FILTER (quote_id NOT IN (SELECT quote_id FROM milestones WHERE quote_id IS NOT NULL)) AS unmatched_keys
FROM contract_log
UNION ALL
SELECT 'milestones.base_quote_id' AS link, count(*) AS total_rows, count(*) - count(base_quote_id) AS null_keys,
       count(*) FILTER (base_quote_id NOT IN (SELECT quote_id FROM milestones WHERE quote_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT base_quote_id) FILTER (base_quote_id NOT IN (SELECT quote_id FROM milestones WHERE quote_id IS NOT NULL)) AS unmatched_keys
FROM milestones
UNION ALL
SELECT 'opportunities.owner_id' AS link, count(*) AS total_rows, count(*) - count(owner_id) AS null_keys,
       count(*) FILTER (owner_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT owner_id) FILTER (owner_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS unmatched_keys
FROM opportunities
UNION ALL
SELECT 'activities.person_id' AS link, count(*) AS total_rows, count(*) - count(person_id) AS null_keys,
       count(*) FILTER (person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT person_id) FILTER (person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)) AS unmatched_keys
FROM activities
UNION ALL
SELECT 'lead_history.lead_id' AS link, count(*) AS total_rows, count(*) - count(lead_id) AS null_keys,
       count(*) FILTER (lead_id NOT IN (SELECT lead_id FROM people WHERE lead_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT lead_id) FILTER (lead_id NOT IN (SELECT lead_id FROM people WHERE lead_id IS NOT NULL)) AS unmatched_keys
FROM lead_history
UNION ALL
SELECT 'activities.campaign_id' AS link, count(*) AS total_rows, count(*) - count(campaign_id) AS null_keys,
       count(*) FILTER (campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT campaign_id) FILTER (campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)) AS unmatched_keys
FROM activities
