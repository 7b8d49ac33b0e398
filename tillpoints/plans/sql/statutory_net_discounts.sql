-- uses: net_discounts
SELECT chain_code, day, sum(loyalty_net_statutory)::DECIMAL(18, 3) AS loyalty_net,
       sum(campaign_net_statutory)::DECIMAL(18, 3) AS campaign_net
FROM net_discounts
GROUP BY ALL
