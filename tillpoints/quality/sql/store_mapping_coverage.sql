-- uses: unpadded_pos, redeeming_stores
SELECT legacy_store_code, mapped_code, store_count,
       CASE WHEN store_count = 1 THEN 'mapped'
            WHEN store_count > 1 THEN 'shared'
            WHEN mapped_code IN (SELECT legacy_store_code FROM unpadded_stores) THEN 'excluded'
            ELSE 'unknown'
       END AS status,
       count(*) AS line_count, coalesce(sum(points_spent), 0)::BIGINT AS points_spent
FROM (
    SELECT *,
           (SELECT count(DISTINCT store_code) FROM redeeming_stores s
            WHERE s.legacy_store_code = p.mapped_code) AS store_count
    FROM unpadded_pos p
)
GROUP BY ALL
