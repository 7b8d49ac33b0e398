-- uses: programme_chains, ledger_entries
WITH stored AS (
    SELECT chain_code, day FROM ledger_history
    UNION
    SELECT chain_code, day FROM ledger_entries
    WHERE day BETWEEN 20240201 AND if(chain_code = '01', 20240320, 20240229)
      AND NOT (chain_code = '02' AND day BETWEEN 20240211 AND 20240214)
), gaps AS (
    SELECT chain_code, day::INT AS day FROM programme_chains, calendar
    WHERE day BETWEEN (SELECT min(day) FROM stored) AND 20240331
    EXCEPT FROM stored
), fed AS (
    SELECT DISTINCT chain_code, day, 'closed' AS outcome FROM programme_sales
)
SELECT chain_code, day, coalesce(outcome, 'no_feed') AS status,
       count(entry_type) AS ledger_rows, count(entry_type) AS fact_rows,
       coalesce(sum(points_accrued), 0)::DECIMAL(18, 3) AS points_accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed,
       coalesce(sum(discount_net), 0)::DECIMAL(18, 3) AS discount_net
FROM gaps LEFT JOIN fed USING (chain_code, day) LEFT JOIN ledger_entries USING (chain_code, day)
GROUP BY 1, 2, 3
