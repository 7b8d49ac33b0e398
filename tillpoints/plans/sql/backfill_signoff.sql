-- uses: programme_chains, points_accrual, points_redemption, day_totals
WITH figures AS (
    SELECT chain_code, day FROM programme_chains, (
        SELECT day FROM (SELECT day FROM sales_lines UNION SELECT day FROM pos_lines)
        SEMI JOIN calendar USING (day))
    UNION ALL BY NAME
    SELECT chain_code, day, points_ticket FROM pos_snapshot
    UNION ALL BY NAME
    SELECT chain_code, day, 1 AS line FROM ticket_lines
    UNION ALL BY NAME
    SELECT chain_code, day, points_redeemed, discount_gross, discount_net FROM points_redemption
    UNION ALL BY NAME
    SELECT chain_code, day, net_identified, net, points_accrued FROM points_accrual
    UNION ALL BY NAME
    SELECT chain_code, day, basis = 0 AS zero_basis, control_total IS NULL AS no_control
    FROM day_totals WHERE valid_lines > 0
)
SELECT chain_code, month, sum(points_ticket)::BIGINT AS snapshot_points, count(line) AS line_count,
       sum(points_redeemed)::BIGINT AS points_redeemed,
       sum(discount_gross)::DECIMAL(18, 2) AS discount_gross,
       sum(discount_net)::DECIMAL(18, 3) AS discount_net,
       sum(net_identified)::DECIMAL(18, 2) AS net_identified, sum(net)::DECIMAL(18, 2) AS net,
       sum(points_accrued)::DECIMAL(18, 3) AS points_accrued,
       count(*) FILTER (zero_basis) AS zero_basis_days,
       count(*) FILTER (no_control) AS no_control_days
FROM (
    SELECT *, (day // 100)::INT AS month FROM figures
    UNION ALL BY NAME SELECT * FROM figures
    UNION ALL BY NAME SELECT chain_code FROM programme_chains
)
GROUP BY ALL
