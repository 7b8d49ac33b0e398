-- uses: ledger_entries
SELECT chain_code, day, entry_type, count(*) AS row_count, sum(net)::DECIMAL(18, 2) AS net,
       sum(discount_net)::DECIMAL(18, 3) AS discount_net,
       sum(points_redeemed)::BIGINT AS points_redeemed,
       sum(points_accrued)::DECIMAL(18, 3) AS points_accrued
FROM (
    SELECT * FROM ledger_history
    UNION ALL SELECT * FROM ledger_entries
    UNION ALL SELECT * FROM ledger_entries
              WHERE chain_code = '02' AND day BETWEEN 20240228 AND 20240312
)
GROUP BY ALL
