-- uses: programme_sales, control_totals
SELECT *,
       (sum(feed_discount::DOUBLE * control_total) OVER chain)
           / nullif(sum(feed_discount ** 2) FILTER (control_total IS NOT NULL) OVER chain, 0)
           AS slope,
       slope * feed_discount AS estimated_total
FROM (
    SELECT chain_code, day, coalesce(sum(discount), 0)::DECIMAL(18, 2) AS feed_discount
    FROM programme_sales
    WHERE loyalty
    GROUP BY ALL
) LEFT JOIN control_totals USING (chain_code, day)
WINDOW chain AS (PARTITION BY chain_code)
