-- Each ticket of the programme's chains, with the points that the earning rule gives it.
-- uses: programme_sales
SELECT chain_code, day, ticket_id, bool_or(customer_type = 1) IS TRUE AS has_member,
       (max(ticket_total) * 100)::BIGINT AS total_cents,
       coalesce(has_member::INT * (total_cents // 750), 0) AS rule_points
FROM programme_sales
WHERE ticket_id IS NOT NULL
GROUP BY 1, 2, 3
