-- uses: paired_pos
SELECT day, month, chain_code, legacy_store_code, store_code, register, ticket_number, "time",
       ticket_id, product_code, points_ticket, points_spent, promo_units,
       (redeems AND ticket_id IS NOT NULL)::INT AS has_evidence, loaded_at
FROM paired_pos
WHERE product_code <> ''
