-- uses: distinct_entries
SELECT product_code, points::DECIMAL(18, 3) AS points_accrued,
       row_number() OVER ranking AS position,
       (sum(points) OVER ranking)::DOUBLE / (sum(points) OVER ())::DOUBLE AS cumulative_share,
       CASE WHEN sum(points) OVER ranking - points < 0.80 * sum(points) OVER () THEN 'A'
            WHEN sum(points) OVER ranking - points < 0.95 * sum(points) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (SELECT product_code, sum(points_accrued) AS points FROM distinct_entries GROUP BY ALL)
WHERE points > 0
WINDOW ranking AS (ORDER BY points DESC, product_code)
