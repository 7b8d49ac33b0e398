-- uses: pos_snapshot, ticket_lines
SELECT DISTINCT chain_code, day, month, store_code, ticket_id, has_evidence, points_ticket
FROM pos_snapshot SEMI JOIN ticket_lines USING (chain_code, day, ticket_id)
