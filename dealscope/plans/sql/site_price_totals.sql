-- Total charge per quote, site, product, address and country.
SELECT quote_id, site_id, product_code, address_id, country, CAST(sum(recurring + one_time) AS DECIMAL(18, 2)) AS total
FROM price_lines GROUP BY quote_id, site_id, product_code, address_id, country
