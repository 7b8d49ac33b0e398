-- uses: sold_tickets
SELECT chain_code, day // 100 AS month, (rate_cents * 0.01)::DECIMAL(18, 2) AS amount_per_point,
       count(*) AS ticket_count,
       count(*) FILTER (abs(total_cents) < rate_cents) AS zero_point_tickets,
       sum(total_cents // rate_cents)::BIGINT AS points_issued,
       round(points_issued * 0.02625, 2)::DECIMAL(18, 2) AS points_cost
FROM (SELECT *, unnest([500, 750, 1000, 1500]) AS rate_cents FROM sold_tickets)
WHERE has_member AND total_cents IS NOT NULL
GROUP BY 1, 2, 3
