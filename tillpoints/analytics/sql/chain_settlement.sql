-- uses: distinct_entries
WITH months AS (
    SELECT customer_id, month, chain_code, (sum(points_accrued) * 1000)::HUGEINT AS awarded,
           sum(points_redeemed) AS redeemed
    FROM distinct_entries
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
stakes AS (
    SELECT spent.customer_id, spent.month, spent.chain_code, earned.chain_code AS issuing_chain,
           sum(earned.awarded) AS stake,
           sum(stake) OVER (PARTITION BY spent.customer_id, spent.month, spent.chain_code) AS whole
    FROM months spent
    JOIN months earned ON earned.customer_id = spent.customer_id AND earned.month <= spent.month
    GROUP BY 1, 2, 3, 4
    HAVING stake > 0
)
SELECT month, issuing_chain, chain_code AS redeeming_chain, count(*) AS member_count,
       (sum(coalesce((2000 * redeemed * stake + sign(redeemed) * whole) // (2 * whole),
                     1000 * redeemed)) * 0.001)::DECIMAL(18, 3) AS points,
       round(points::DECIMAL(30, 3) * 0.02625, 2)::DECIMAL(18, 2) AS amount
FROM months LEFT JOIN stakes USING (customer_id, month, chain_code)
WHERE redeemed <> 0
GROUP BY 1, 2, 3
