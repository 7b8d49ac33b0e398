-- uses: programme_sales
SELECT chain_code, day, ticket_id, min(customer_id) AS customer_id,
       max(ticket_total) AS ticket_total, (max(ticket_total) * 100)::BIGINT // 750 AS ticket_points
FROM programme_sales
WHERE customer_type = 1 AND ticket_id IS NOT NULL AND ticket_total IS NOT NULL
  AND loaded_at::DATE - try_strptime(day::VARCHAR, '%Y%m%d')::DATE <= 7
GROUP BY ALL
