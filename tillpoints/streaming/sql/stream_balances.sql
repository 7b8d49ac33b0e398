SELECT customer_id, count(*) AS entry_count, sum(points_accrued)::DECIMAL(18, 3) AS points_accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed,
       sum(points_accrued - coalesce(points_redeemed, 0))::DECIMAL(18, 3) AS balance,
       max(day) AS last_day
FROM ledger_history
WHERE customer_id IS NOT NULL
GROUP BY ALL
