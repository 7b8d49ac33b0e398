-- What a close stores for each chain and day.
-- uses: fact_rows
SELECT chain_code, day_key AS day, count(*) FILTER (entry_type = '1') AS accrual_rows,
       count(*) FILTER (entry_type = '0') AS redemption_rows,
       coalesce(sum(points_accrued), 0)::DECIMAL(18, 3) AS points_accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed,
       coalesce(sum(discount_gross), 0)::DECIMAL(18, 2) AS discount_gross,
       coalesce(sum(discount_net), 0)::DECIMAL(18, 3) AS discount_net,
       count(*) FILTER (store_key IS NULL) AS unkeyed_rows
FROM fact_rows
GROUP BY ALL
