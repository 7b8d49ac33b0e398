-- uses: active_products
SELECT DISTINCT chain_code, day, ticket_id, product_code
FROM programme_sales SEMI JOIN active_products USING (chain_code, day, product_code)
WHERE loyalty AND ticket_id IS NOT NULL
