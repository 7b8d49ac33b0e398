-- uses: product_scans
SELECT chain_code, store_code, day, count(*) AS scan_count,
       count(*) FILTER (has_evidence = 1) AS redeeming_scans,
       coalesce(sum(points_spent), 0)::BIGINT AS points_spent
FROM product_scans
GROUP BY ALL
