-- uses: active_products
SELECT *,
       if(customer_type = 1, net, 0)::DECIMAL(18, 2) AS net_identified,
       if(customer_type = 1, 1, 0) * ((ticket_total * 100)::BIGINT // 750) AS ticket_points,
       gross::DOUBLE / nullif(ticket_total, 0)::DOUBLE AS gross_share,
       ticket_points * gross_share AS points_earned
FROM (
    SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
           ticket_total, product_code, day // 100 AS month,
           sum(gross)::DECIMAL(18, 2) AS gross, sum(net)::DECIMAL(18, 2) AS net,
           sum(margin)::DECIMAL(18, 2) AS margin, sum(quantity)::DECIMAL(18, 3) AS quantity,
           sum(discount)::DECIMAL(18, 2) AS discount,
           sum(discount * loyalty::INT)::DECIMAL(18, 2) AS loyalty_discount
    FROM programme_sales SEMI JOIN active_products USING (chain_code, day, product_code)
    GROUP BY ALL
)
