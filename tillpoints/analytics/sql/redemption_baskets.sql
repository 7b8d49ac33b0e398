-- uses: programme_sales
SELECT chain_code, day, count(DISTINCT ticket_id) AS tickets,
       count(*) FILTER (loyalty) AS loyalty_lines,
       coalesce(sum(net) FILTER (loyalty), 0)::DECIMAL(18, 2) AS loyalty_net,
       coalesce(sum(margin) FILTER (loyalty), 0)::DECIMAL(18, 2) AS loyalty_margin,
       count(*) FILTER (NOT loyalty) AS other_lines,
       coalesce(sum(net) FILTER (NOT loyalty), 0)::DECIMAL(18, 2) AS other_net,
       coalesce(sum(margin) FILTER (NOT loyalty), 0)::DECIMAL(18, 2) AS other_margin
FROM programme_sales
SEMI JOIN (FROM programme_sales WHERE loyalty) USING (chain_code, day, ticket_id)
GROUP BY ALL
