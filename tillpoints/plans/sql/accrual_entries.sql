-- uses: precise_lines
SELECT day, month, chain_code, store_code, product_code, ticket_id, customer_id, customer_type,
       '1' AS entry_type, sum(net)::DECIMAL(18, 2) AS net,
       sum(net_identified)::DECIMAL(18, 2) AS net_identified,
       coalesce((sum(fine_points) + sign(sum(fine_points)) * 500_000_000_000_001_000)
                // 1_000_000_000_000_000_000 * 0.001, 0)::DECIMAL(18, 3) AS points_accrued,
       count(*) AS line_count
FROM precise_lines
GROUP BY day, month, chain_code, store_code, product_code, ticket_id, customer_id, customer_type,
         precise_lines.net
