-- uses: matched_lines
SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
       ticket_total, product_code,
       (sign(gross - net) * sign(gross)
        * ((abs((gross - net) * 100)::HUGEINT * 2000 + abs(gross * 100)::HUGEINT)
           // nullif(abs(gross * 200), 0)::HUGEINT) * 0.001)::DECIMAL(18, 3) AS tax_share,
       coalesce(round(loyalty_discount::DECIMAL(30, 2) * (1 - tax_share), 3), 0)::DECIMAL(18, 3)
           AS loyalty_net_effective,
       coalesce(round(campaign_discount::DECIMAL(30, 2) * (1 - tax_share), 3), 0)::DECIMAL(18, 3)
           AS campaign_net_effective,
       statutory_net AS loyalty_net_statutory,
       coalesce(if(net = gross, campaign_discount,
                   ((campaign_discount * 100)::HUGEINT * 1000 + sign(campaign_discount) * 59)
                       // 118 * 0.001), 0)::DECIMAL(18, 3) AS campaign_net_statutory
FROM matched_lines
