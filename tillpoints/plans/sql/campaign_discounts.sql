-- uses: programme_sales
SELECT chain_code, day, ticket_id, product_code, sum(discount)::DECIMAL(18, 2) AS campaign_discount
FROM programme_sales
WHERE campaign
GROUP BY ALL
