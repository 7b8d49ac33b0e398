SELECT product_key, rtrim(product_code, ' ') AS product_code, 0 AS is_new FROM dim_product
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY code),
       code, 1
FROM (
    SELECT rtrim(product_code, ' ') AS code FROM products
    UNION SELECT rtrim(product_code, ' ') FROM ledger_history
    EXCEPT SELECT rtrim(product_code, ' ') FROM dim_product
)
WHERE code <> ''
