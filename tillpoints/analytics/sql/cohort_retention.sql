-- uses: ledger_months
SELECT cohort_month,
       (m.month // 100 - cohort_month // 100) * 12 + m.month % 100 - cohort_month % 100
           AS months_since,
       count(DISTINCT c.customer_id) AS cohort_size,
       count(DISTINCT l.customer_id) AS active_members,
       count(DISTINCT l.customer_id) FILTER (entry_type = '0') AS redeeming_members,
       active_members / cohort_size AS retention
FROM (SELECT customer_id, min(month) AS cohort_month
      FROM ledger_history WHERE customer_id IS NOT NULL GROUP BY ALL) c
JOIN ledger_months m ON m.month >= cohort_month
LEFT JOIN ledger_history l ON l.customer_id = c.customer_id AND l.month = m.month
GROUP BY 1, 2
