-- uses: matched_lines
SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
       ticket_total, product_code, gross, net, loyalty_discount, points_ticket, points_spent,
       promo_units, is_loyalty_promo, is_campaign, campaign_discount
FROM matched_lines
