-- uses: allocations
SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
       ticket_total, product_code, net, loyalty_discount, points_spent, is_campaign, is_valid,
       statutory_net, basis, control_total, allocated_discount
FROM allocations
WHERE NOT needs_evidence
