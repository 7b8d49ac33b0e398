-- uses: precise_lines
SELECT chain_code, day, ticket_id, ticket_total, ticket_points,
       sum(gross)::DECIMAL(18, 2) AS gross,
       ((sum(fine_points) + sign(sum(fine_points)) * 500_000_000_000_001_000)
        // 1_000_000_000_000_000_000 * 0.001)::DECIMAL(18, 3) AS points_earned
FROM precise_lines
GROUP BY ALL
