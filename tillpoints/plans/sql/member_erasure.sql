-- uses: distinct_entries
SELECT * REPLACE (
    if(customer_id IN (
           SELECT customer_id FROM distinct_entries
           GROUP BY ALL
           HAVING (SELECT max(entry_date) FROM distinct_entries) - max(entry_date) >= 90),
       NULL, customer_id) AS customer_id)
FROM ledger_history
