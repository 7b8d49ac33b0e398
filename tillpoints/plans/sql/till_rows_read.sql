-- uses: unpadded_pos
SELECT * EXCLUDE (mapped_code, redeems, timed) FROM unpadded_pos SEMI JOIN calendar USING (day)
