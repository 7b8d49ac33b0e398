-- uses: unpadded_sales
SELECT DISTINCT ticket_id, product_code, c.day::INT AS key_day,
       ticket_id || product_code AS line_key
FROM unpadded_sales JOIN calendar c ON c.day::VARCHAR = ticket_id[6:13]
WHERE product_code IS NOT NULL
