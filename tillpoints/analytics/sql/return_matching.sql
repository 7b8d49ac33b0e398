-- uses: unpadded_sales
WITH summed AS (
    SELECT day, ticket_id, customer_id, product_code, sum(gross)::DECIMAL(18, 2) AS gross
    FROM unpadded_sales SEMI JOIN calendar USING (day)
    WHERE customer_type = 1 AND (customer_id || ticket_id || product_code) IS NOT NULL
    GROUP BY ALL
)
SELECT r.day, r.ticket_id, r.customer_id, r.product_code, r.gross AS returned_gross,
       p.day AS purchase_day, p.ticket_id AS purchase_ticket_id, p.gross AS purchase_gross
FROM summed r
LEFT JOIN summed p ON p.customer_id = r.customer_id AND p.product_code = r.product_code
    AND p.day < r.day AND p.gross > 0
WHERE r.gross < 0
QUALIFY row_number() OVER (PARTITION BY r.day, r.ticket_id, r.customer_id, r.product_code
                           ORDER BY p.day DESC, p.ticket_id DESC) = 1
