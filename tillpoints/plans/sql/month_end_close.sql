-- uses: programme_chains, double_load_repair, ledger_entries
WITH stored AS (
    SELECT * EXCLUDE (copies, load_count, copy)
    FROM (SELECT *, unnest(range(copies // load_count)) AS copy
          FROM (SELECT *, count(*) AS copies FROM ledger_history GROUP BY ALL)
          JOIN (SELECT chain_code, day, load_count FROM double_load_repair) USING (chain_code, day))
    UNION ALL BY NAME
    SELECT * FROM ledger_entries WHERE day > (SELECT coalesce(max(day), 0) FROM ledger_history)
), months AS (
    SELECT month::INT AS month
    FROM (SELECT unnest(generate_series(min(month), max(month))) AS month FROM stored)
    WHERE month % 100 BETWEEN 1 AND 12
), movements AS (
    SELECT chain_code, month, count(day) AS entry_count,
           coalesce(sum(net) FILTER (entry_type = '1'), 0)::DECIMAL(18, 2) AS net_sales,
           coalesce(sum(discount_net), 0)::DECIMAL(18, 3) AS discount_net,
           coalesce(sum(points_accrued), 0)::DECIMAL(18, 3) AS points_accrued,
           coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed
    FROM (SELECT chain_code, month FROM programme_chains, months)
    LEFT JOIN stored USING (chain_code, month)
    GROUP BY ALL
), opened AS (
    SELECT *, (
        (SELECT coalesce(sum(points), 0) FROM (SELECT DISTINCT * FROM opening_balances) b
         WHERE rtrim(b.chain_code, ' ') = m.chain_code)
        + (SELECT coalesce(sum(e.points_accrued - e.points_redeemed), 0) FROM movements e
           WHERE e.chain_code = m.chain_code AND e.month < m.month)
    )::DECIMAL(18, 3) AS opening_points
    FROM movements m
)
SELECT chain_code, month, entry_count, net_sales, discount_net, opening_points, points_accrued,
       points_redeemed,
       (opening_points + points_accrued - points_redeemed)::DECIMAL(18, 3) AS closing_points,
       round(closing_points::DECIMAL(30, 3) * 0.02625, 2)::DECIMAL(18, 2) AS liability
FROM opened
