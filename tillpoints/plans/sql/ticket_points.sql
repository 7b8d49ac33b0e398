-- uses: ticket_lines
SELECT DISTINCT chain_code, day, ticket_id, customer_type, ticket_total, ticket_points
FROM ticket_lines
