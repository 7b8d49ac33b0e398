-- uses: store_keys, product_keys
SELECT column_name, code, count(*) AS entry_count,
       sum(points_accrued)::DECIMAL(18, 3) AS points_accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed, max(day) AS last_day
FROM (
    FROM (SELECT *, 'store_code' AS column_name, rtrim(store_code, ' ') AS code FROM ledger_history)
    ANTI JOIN store_keys USING (code)
    UNION ALL
    FROM (SELECT *, 'product_code', rtrim(product_code, ' ') AS code FROM ledger_history)
    ANTI JOIN product_keys USING (code)
)
GROUP BY ALL
