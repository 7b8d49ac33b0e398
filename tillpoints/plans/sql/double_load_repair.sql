SELECT chain_code, day, load_count, sum(copies)::BIGINT AS rows_before,
       sum(copies // load_count)::BIGINT AS rows_after,
       sum((copies - copies // load_count) * points_accrued)::DECIMAL(18, 3) AS points_removed
FROM (
    SELECT *,
           list_reduce(list(DISTINCT copies) OVER (PARTITION BY chain_code, day),
                       lambda a, b: gcd(a, b)) AS load_count
    FROM (SELECT *, count(*) AS copies FROM ledger_history GROUP BY ALL)
)
GROUP BY ALL
