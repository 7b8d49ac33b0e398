-- uses: matched_lines
SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
       ticket_total, product_code, loyalty_discount, points_spent, is_campaign
FROM matched_lines
WHERE is_valid = 1
