SELECT table_name, column_name, rtrim(padded, ' ') AS code,
       if(padded IS NULL, 'missing', 'repeated') AS problem, count(*) AS row_count
FROM (
    SELECT 'products', 'product_code', product_code FROM products
    UNION ALL SELECT 'dim_product', 'product_code', product_code FROM dim_product
    UNION ALL SELECT 'stores', 'store_code', store_code FROM stores
    UNION ALL SELECT 'stores', 'legacy_store_code', legacy_store_code FROM stores
    UNION ALL SELECT 'dim_store', 'store_code', store_code FROM dim_store
) codes(table_name, column_name, padded)
GROUP BY 1, 2, 3, 4
HAVING row_count > 1 OR problem = 'missing'
