-- uses: distinct_entries
SELECT chain_code, month,
       (row_number() OVER (PARTITION BY chain_code, month
                           ORDER BY sum(points_redeemed) DESC, product_code))::INT AS position,
       product_code, sum(points_redeemed)::BIGINT AS points_redeemed,
       sum(discount_net)::DECIMAL(18, 3) AS discount_net,
       count(DISTINCT customer_id) AS member_count
FROM distinct_entries
WHERE entry_type = '0'
GROUP BY chain_code, month, product_code
HAVING sum(points_redeemed) > 0
QUALIFY position <= 10
