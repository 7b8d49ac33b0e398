-- uses: programme_sales, active_products
SELECT chain_code, day, ticket_id, product_code,
       bool_or(loyalty AND a.day IS NOT NULL)::INT AS is_loyalty_promo,
       bool_or(campaign)::INT AS is_campaign,
       (sum(discount) FILTER (campaign))::DECIMAL(18, 2) AS campaign_discount
FROM programme_sales LEFT JOIN active_products a USING (chain_code, day, product_code)
WHERE (loyalty AND a.day IS NOT NULL OR campaign) AND ticket_id IS NOT NULL
GROUP BY ALL
