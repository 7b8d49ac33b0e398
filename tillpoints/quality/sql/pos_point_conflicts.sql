-- uses: pos_snapshot
SELECT chain_code, day, ticket_id, product_code, count(*) AS version_count,
       max(points_spent) AS points_picked,
       coalesce(sum(points_spent) - max(points_spent), 0)::BIGINT AS points_ignored
FROM (
    SELECT DISTINCT chain_code, day, ticket_id, product_code, points_spent, promo_units,
           points_ticket
    FROM pos_snapshot
    WHERE has_evidence = 1
)
GROUP BY ALL
HAVING count(*) > 1
