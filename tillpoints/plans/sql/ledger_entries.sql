-- uses: points_accrual, points_redemption
SELECT day, month, chain_code, store_code, product_code, ticket_id, customer_id, discount_gross,
       discount_net, net_identified, net, points_redeemed, points_accrued, entry_type
FROM (
    SELECT *, 0::DECIMAL(18, 3) AS points_accrued FROM points_redemption
    UNION ALL BY NAME
    SELECT *, 0::DECIMAL(18, 2) AS discount_gross, 0::DECIMAL(18, 3) AS discount_net,
           0::BIGINT AS points_redeemed
    FROM points_accrual
)
