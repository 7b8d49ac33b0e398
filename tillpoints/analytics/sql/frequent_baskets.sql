-- uses: unpadded_sales
WITH RECURSIVE held AS (
    SELECT ticket_id, product_code, count(DISTINCT ticket_id) OVER () AS n
    FROM unpadded_sales
    WHERE customer_type = 1 AND quantity > 0 AND ticket_id <> '' AND product_code <> ''
    GROUP BY ticket_id, product_code
),
found(ticket_id, product_codes, n) AS (
    SELECT ticket_id, [product_code], n FROM held
    UNION ALL
    SELECT ticket_id, list_append(product_codes, product_code), held.n
    FROM found JOIN held USING (ticket_id)
    WHERE product_code > product_codes[-1] AND len(product_codes) < 4
    QUALIFY count(*) OVER (PARTITION BY product_codes, product_code) >= greatest(10, held.n / 1000)
)
SELECT product_codes, len(product_codes)::INT AS set_size, count(*) AS basket_count,
       count(*) / n AS support
FROM found
WHERE len(product_codes) > 1
GROUP BY product_codes, n
