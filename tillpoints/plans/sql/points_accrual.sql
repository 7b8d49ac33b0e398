-- uses: accrual_entries
SELECT * EXCLUDE (line_count) FROM accrual_entries
