-- uses: programme_sales, mastered_products
SELECT DISTINCT chain_code, day, product_code
FROM programme_sales SEMI JOIN mastered_products USING (product_code)
WHERE customer_type = 1
