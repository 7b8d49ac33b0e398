-- uses: programme_sales, store_keys, product_keys
SELECT DISTINCT store_code, product_code, store_key, product_key
FROM programme_sales
LEFT JOIN store_keys s ON s.code = store_code
LEFT JOIN product_keys p ON p.code = product_code
