-- uses: sold_tickets, points_accrual
SELECT chain_code, day, count(*) AS ticket_count, sum(rule_points)::BIGINT AS points_due,
       sum(posted)::DECIMAL(18, 3) AS points_posted,
       sum(rule_points - posted)::DECIMAL(18, 3) AS points_lost,
       count(*) FILTER (rule_points > posted + 0.05) AS short_tickets,
       count(*) FILTER (posted > rule_points + 0.05) AS over_tickets
FROM (
    SELECT chain_code, day, ticket_id, rule_points, coalesce(sum(points_accrued), 0) AS posted
    FROM sold_tickets LEFT JOIN points_accrual USING (chain_code, day, ticket_id)
    WHERE has_member
    GROUP BY ALL
)
GROUP BY ALL
