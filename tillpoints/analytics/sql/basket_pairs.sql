-- uses: unpadded_sales
WITH held AS (
    SELECT ticket_id, product_code, count(*) OVER (PARTITION BY product_code) AS baskets
    FROM unpadded_sales
    WHERE quantity > 0 AND ticket_id <> '' AND product_code <> ''
    GROUP BY ticket_id, product_code
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT ticket_id) FROM held) / (a.baskets * b.baskets) AS lift
FROM held a JOIN held b ON a.ticket_id = b.ticket_id AND a.product_code < b.product_code
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
