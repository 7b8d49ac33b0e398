-- uses: active_products
SELECT DISTINCT chain_code, day, product_code, (a.day IS NOT NULL)::INT AS is_active
FROM programme_sales LEFT JOIN active_products a USING (chain_code, day, product_code)
