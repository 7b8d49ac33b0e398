-- uses: programme_sales
SELECT chain_code, day // 100 AS month,
       CASE WHEN loyalty THEN 'loyalty' WHEN campaign THEN 'campaign'
            WHEN coalesce(promo_code, '') IN ('', '0') THEN 'none' ELSE 'other'
       END AS promo_kind,
       count(DISTINCT ticket_id) AS ticket_count,
       count(DISTINCT customer_id) FILTER (customer_type = 1) AS member_count,
       coalesce(sum(gross), 0)::DECIMAL(18, 2) AS gross,
       coalesce(sum(net), 0)::DECIMAL(18, 2) AS net,
       coalesce(sum(discount), 0)::DECIMAL(18, 2) AS discount,
       coalesce(sum(margin), 0)::DECIMAL(18, 2) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(net), 0)::DOUBLE AS margin_rate
FROM programme_sales
GROUP BY ALL
