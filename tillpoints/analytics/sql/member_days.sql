-- The points of each member and day.
-- uses: distinct_entries
SELECT customer_id, day, month, entry_date, sum(points_accrued) AS accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS redeemed
FROM distinct_entries
WHERE customer_id IS NOT NULL
GROUP BY ALL
