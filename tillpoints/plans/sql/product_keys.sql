-- The largest surrogate key of each product code.
SELECT rtrim(product_code, ' ') AS code, max(product_key) AS product_key
FROM dim_product
GROUP BY ALL
