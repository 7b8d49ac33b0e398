-- The redemption entries under the usual rule and under the strict one.
-- uses: allocations
SELECT needs_evidence, day, month, chain_code, store_code, product_code, ticket_id, customer_id,
       customer_type, '0' AS entry_type,
       sum(loyalty_discount)::DECIMAL(18, 2) AS discount_gross,
       sum(allocated_discount)::DECIMAL(18, 3) AS discount_net,
       sum(points_spent)::BIGINT AS points_redeemed, sum(net)::DECIMAL(18, 2) AS net,
       sum(net_identified)::DECIMAL(18, 2) AS net_identified
FROM allocations
WHERE is_valid = 1 AND is_campaign = 0
GROUP BY ALL
