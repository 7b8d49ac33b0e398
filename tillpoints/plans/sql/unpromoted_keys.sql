-- uses: ticket_lines, loyalty_promo_keys, campaign_discounts
SELECT chain_code, day, ticket_id, product_code FROM ticket_lines WHERE ticket_id IS NOT NULL
EXCEPT SELECT * FROM loyalty_promo_keys
EXCEPT SELECT * EXCLUDE (campaign_discount) FROM campaign_discounts
