-- uses: programme_sales, paired_pos
SELECT s.chain_code, s.day, s.ticket_id, s.product_code, (count(t.day) > 0)::INT AS is_confirmed,
       max(t.points_spent) AS points_spent
FROM programme_sales s
LEFT JOIN paired_pos t
    ON t.chain_code = s.chain_code AND t.day = s.day AND t.ticket_id = s.ticket_id
    AND t.product_code = s.product_code AND t.product_code <> ''
    AND t.loaded_at BETWEEN s.loaded_at - INTERVAL 48 HOURS AND s.loaded_at + INTERVAL 48 HOURS
WHERE s.loyalty AND (s.ticket_id || s.product_code) IS NOT NULL AND s.loaded_at IS NOT NULL
GROUP BY ALL
