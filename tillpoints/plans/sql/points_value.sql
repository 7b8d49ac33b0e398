-- uses: matched_lines
SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
       ticket_total, product_code, points_spent,
       coalesce(round(points_spent * 0.02625, 3), 0)::DECIMAL(18, 3) AS points_value
FROM matched_lines
