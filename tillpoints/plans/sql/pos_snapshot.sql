-- uses: paired_pos
SELECT DISTINCT day, month, chain_code, legacy_store_code, store_code, register, ticket_number,
       "time", ticket_id, product_code, points_ticket, points_spent, promo_units,
       (bool_or(redeems AND ticket_id IS NOT NULL)
            OVER (PARTITION BY chain_code, day, ticket_id, product_code))::INT AS has_evidence
FROM paired_pos
WHERE product_code <> ''
