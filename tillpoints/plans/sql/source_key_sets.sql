-- uses: line_key_flags
SELECT chain_code, day, ticket_id, product_code, in_sales, in_pos, pos_no_evidence
FROM line_key_flags
WHERE in_sales + in_pos > 0
