-- uses: active_products, programme_chains
SELECT 'master' AS scope, count(*) AS product_count FROM mastered_products
UNION ALL
SELECT chain_code, count(DISTINCT product_code)
FROM programme_chains LEFT JOIN active_products USING (chain_code)
GROUP BY chain_code
