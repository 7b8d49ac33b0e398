-- uses: distinct_entries, unpadded_stores
SELECT grouping(month, region, category)::INT AS rolled_up, month, region, category,
       count(*) AS entry_count,
       coalesce(sum(net) FILTER (entry_type = '1'), 0)::DECIMAL(18, 2) AS net_sales,
       sum(discount_net)::DECIMAL(18, 3) AS discount_net,
       sum(points_accrued)::DECIMAL(18, 3) AS points_accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed
FROM distinct_entries e
LEFT JOIN (SELECT store_code, min(region) AS region FROM unpadded_stores GROUP BY ALL) s
    ON s.store_code = rtrim(e.store_code, ' ')
LEFT JOIN (SELECT rtrim(product_code, ' ') AS code, min(rtrim(category, ' ')) AS category
           FROM products GROUP BY ALL) p
    ON p.code = rtrim(e.product_code, ' ')
GROUP BY CUBE (month, region, category)
HAVING count(*) > 0
