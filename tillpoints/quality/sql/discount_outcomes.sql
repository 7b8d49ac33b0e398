-- uses: points_redemption, picked_scans
SELECT chain_code, day,
       CASE WHEN r.day IS NOT NULL THEN 'published'
            WHEN ticket_id IS NULL THEN 'no_ticket'
            WHEN a.day IS NULL THEN 'inactive_product'
            WHEN t.day IS NOT NULL THEN 'campaign'
            WHEN s.store_code IS NULL THEN 'store_cannot_redeem'
            ELSE 'not_scanned'
       END AS outcome,
       count(*) AS line_count, coalesce(sum(discount), 0)::DECIMAL(18, 2) AS discount
FROM programme_sales
LEFT JOIN (SELECT DISTINCT chain_code, day, ticket_id, product_code FROM points_redemption) r
    USING (chain_code, day, ticket_id, product_code)
LEFT JOIN active_products a USING (chain_code, day, product_code)
LEFT JOIN picked_scans t USING (chain_code, day, ticket_id, product_code)
LEFT JOIN (SELECT DISTINCT chain_code, store_code FROM redeeming_stores) s
    USING (chain_code, store_code)
WHERE loyalty
GROUP BY ALL
