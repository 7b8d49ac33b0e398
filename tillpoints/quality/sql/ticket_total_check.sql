-- uses: unpadded_sales
SELECT *,
       CASE WHEN min_total IS NULL THEN 'no_total'
            WHEN min_total < max_total THEN 'several_totals'
            ELSE 'sum_differs'
       END AS problem
FROM (
    SELECT chain_code, day, ticket_id, count(*) AS line_count,
           coalesce(sum(gross), 0)::DECIMAL(18, 2) AS gross,
           min(ticket_total) AS min_total, max(ticket_total) AS max_total
    FROM unpadded_sales
    WHERE ticket_id IS NOT NULL
    GROUP BY ALL
)
WHERE (gross = min_total AND gross = max_total) IS NOT TRUE
