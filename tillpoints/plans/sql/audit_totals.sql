-- uses: programme_chains, points_accrual, points_redemption, day_totals
SELECT chain_code, snapshot_points, coalesce(line_count, 0) AS line_count, points_redeemed,
       discount_gross, discount_net, net_identified, net, points_accrued,
       coalesce(zero_basis_days, 0) AS zero_basis_days,
       coalesce(no_control_days, 0) AS no_control_days
FROM programme_chains
LEFT JOIN (SELECT chain_code, sum(points_ticket)::BIGINT AS snapshot_points
           FROM pos_snapshot GROUP BY ALL) USING (chain_code)
LEFT JOIN (SELECT chain_code, count(*) AS line_count
           FROM ticket_lines GROUP BY ALL) USING (chain_code)
LEFT JOIN (SELECT chain_code, sum(points_redeemed)::BIGINT AS points_redeemed,
                  sum(discount_gross)::DECIMAL(18, 2) AS discount_gross,
                  sum(discount_net)::DECIMAL(18, 3) AS discount_net
           FROM points_redemption GROUP BY ALL) USING (chain_code)
LEFT JOIN (SELECT chain_code, sum(net_identified)::DECIMAL(18, 2) AS net_identified,
                  sum(net)::DECIMAL(18, 2) AS net,
                  sum(points_accrued)::DECIMAL(18, 3) AS points_accrued
           FROM points_accrual GROUP BY ALL) USING (chain_code)
LEFT JOIN (SELECT chain_code, count(*) FILTER (basis = 0) AS zero_basis_days,
                  count(*) FILTER (control_total IS NULL) AS no_control_days
           FROM day_totals WHERE valid_lines > 0 GROUP BY ALL) USING (chain_code)
