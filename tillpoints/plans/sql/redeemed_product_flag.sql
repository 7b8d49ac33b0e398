-- uses: matched_lines
SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
       ticket_total, product_code,
       (max(is_valid * (1 - is_campaign))
            OVER (PARTITION BY chain_code, day, product_code))::VARCHAR AS redeemed_product_flag
FROM matched_lines
