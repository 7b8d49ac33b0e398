-- uses: unpadded_sales, mastered_products
SELECT day,
       CASE WHEN (day IN (SELECT day FROM calendar)) IS NOT TRUE THEN 'bad_day'
            WHEN (chain_code IN ('01', '02')) IS NOT TRUE THEN 'bad_chain'
            WHEN starts_with(ticket_id, store_code || '-' || day || '-') IS NOT TRUE
                THEN 'bad_ticket'
            WHEN (product_code IN (FROM mastered_products)) IS NOT TRUE THEN 'unknown_product'
            WHEN gross IS NULL OR net IS NULL OR ticket_total IS NULL THEN 'missing_amount'
            WHEN customer_type = 1 AND coalesce(customer_id, '') = '' THEN 'no_customer'
            ELSE 'ok'
       END AS status,
       count(*) AS line_count, coalesce(sum(gross), 0)::DECIMAL(18, 2) AS gross
FROM unpadded_sales
GROUP BY ALL
