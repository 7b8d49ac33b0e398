-- The one snapshot row that counts for each line key.
-- uses: pos_snapshot
SELECT DISTINCT ON (chain_code, day, ticket_id, product_code)
       chain_code, day, ticket_id, product_code, has_evidence, points_spent, promo_units,
       points_ticket
FROM pos_snapshot
WHERE ticket_id IS NOT NULL
ORDER BY points_spent DESC NULLS LAST, promo_units DESC NULLS LAST, points_ticket DESC NULLS LAST
