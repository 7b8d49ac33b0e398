-- uses: paired_pos
SELECT DISTINCT store_code, day, register, ticket_number, "time", ticket_id FROM paired_pos
