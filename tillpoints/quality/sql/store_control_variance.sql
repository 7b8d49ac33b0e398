-- uses: control_amounts, points_redemption
SELECT chain_code, day // 100 AS month, store_code,
       coalesce(-sum(loyalty_amount), 0)::DECIMAL(18, 2) AS store_control,
       coalesce(sum(discount_net), 0)::DECIMAL(18, 3) AS published,
       (published - store_control)::DECIMAL(18, 3) AS variance
FROM (FROM control_amounts UNION ALL BY NAME FROM points_redemption)
GROUP BY 1, 2, 3
