-- Each code of the product master once.
SELECT DISTINCT rtrim(product_code, ' ') AS product_code
FROM products
WHERE product_code IS NOT NULL
