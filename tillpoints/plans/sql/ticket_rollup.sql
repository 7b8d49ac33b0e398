-- uses: matched_lines
SELECT day, month, chain_code, customer_type, store_code, customer_id, ticket_id, card_number,
       ticket_points, points_ticket, l.net AS line_net, sum(l.net)::DECIMAL(18, 2) AS net,
       sum(net_identified)::DECIMAL(18, 2) AS net_identified,
       sum(margin)::DECIMAL(18, 2) AS margin, sum(gross)::DECIMAL(18, 2) AS gross,
       sum(discount)::DECIMAL(18, 2) AS discount,
       ((sum(fine_points) + sign(sum(fine_points)) * 500_000_000_000_001_000)
        // 1_000_000_000_000_000_000 * 0.001)::DECIMAL(18, 3) AS points_earned
FROM matched_lines l
GROUP BY ALL
