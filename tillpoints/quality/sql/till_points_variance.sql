-- uses: sold_tickets, pos_snapshot
SELECT chain_code, day, ticket_id, rule_points, max(points_ticket) AS till_points,
       till_points - rule_points AS variance,
       CASE sign(variance) WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'equal'
            ELSE 'no_till'
       END AS status
FROM sold_tickets LEFT JOIN pos_snapshot USING (chain_code, day, ticket_id)
GROUP BY 1, 2, 3, 4
