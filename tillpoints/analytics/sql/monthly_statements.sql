-- uses: member_days, ledger_months
SELECT customer_id, m.month,
       sum(if(d.month < m.month, accrued - redeemed, 0))::DECIMAL(18, 3) AS opening_balance,
       sum(if(d.month = m.month, accrued, 0))::DECIMAL(18, 3) AS points_accrued,
       sum(if(d.month = m.month, redeemed, 0))::BIGINT AS points_redeemed,
       sum(accrued - redeemed)::DECIMAL(18, 3) AS closing_balance
FROM ledger_months m JOIN member_days d ON d.month <= m.month
GROUP BY ALL
