-- Priced line items per opportunity.
SELECT opp_id, count(*) AS n FROM price_lines WHERE opp_id IS NOT NULL GROUP BY opp_id
