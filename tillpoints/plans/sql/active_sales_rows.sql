-- uses: sales_rows_read, active_products
SELECT * FROM sales_rows_read SEMI JOIN active_products USING (chain_code, day, product_code)
