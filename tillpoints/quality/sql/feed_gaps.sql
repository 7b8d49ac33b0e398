-- uses: programme_sales, pos_snapshot
SELECT chain_code, day, split_part(ticket_id, '-', 1) AS store_code,
       count(*) FILTER (sold AND scanned) AS both_keys,
       count(*) FILTER (scanned IS NULL) AS sales_only,
       count(*) FILTER (sold IS NULL) AS till_only,
       CASE count(*) WHEN sales_only THEN 'no_till' WHEN till_only THEN 'no_sales'
            WHEN both_keys THEN 'complete' ELSE 'partial'
       END AS status
FROM (SELECT DISTINCT chain_code, day, ticket_id, product_code, true AS sold FROM programme_sales)
FULL JOIN (SELECT DISTINCT chain_code, day, ticket_id, product_code, true AS scanned
           FROM pos_snapshot) USING (chain_code, day, ticket_id, product_code)
WHERE ticket_id <> '' AND product_code <> ''
GROUP BY 1, 2, 3
