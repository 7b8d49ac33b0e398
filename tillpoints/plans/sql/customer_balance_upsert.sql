-- uses: distinct_entries
SELECT customer_id, sum(points_accrued)::DECIMAL(18, 3) AS points_accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed,
       sum(points_accrued - coalesce(points_redeemed, 0))::DECIMAL(18, 3) AS balance,
       min(day) AS first_day, max(day) AS last_day
FROM distinct_entries
WHERE customer_id IS NOT NULL
GROUP BY ALL
