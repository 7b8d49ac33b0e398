-- uses: unpadded_pos
SELECT day, legacy_store_code, mapped_code, count(*) AS line_count
FROM unpadded_pos SEMI JOIN calendar USING (day)
WHERE legacy_store_code IS DISTINCT FROM mapped_code
GROUP BY ALL
