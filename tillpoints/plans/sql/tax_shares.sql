-- uses: net_discounts
SELECT chain_code, day, tax_share, count(*) AS line_count FROM net_discounts GROUP BY ALL
