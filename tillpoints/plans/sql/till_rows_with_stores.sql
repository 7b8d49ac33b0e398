-- uses: paired_pos
SELECT * EXCLUDE (mapped_code, redeems, timed) FROM paired_pos
