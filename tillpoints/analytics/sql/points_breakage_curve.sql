-- uses: member_days
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT customer_id, entry_date, accrued - redeemed AS change, row_number() OVER so_far AS turn,
           sum(greatest(accrued - redeemed, 0)) OVER so_far AS opened
    FROM member_days
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY day)
), replay AS (
    SELECT customer_id, entry_date, turn, 0::DECIMAL(38, 3) AS used_before, used_before AS used
    FROM changes WHERE turn = 1
    UNION ALL
    SELECT c.customer_id, c.entry_date, c.turn, r.used, least(r.used - least(change, 0), opened)
    FROM replay r JOIN changes c ON c.customer_id = r.customer_id AND c.turn = r.turn + 1
), uses AS (
    SELECT customer_id, entry_date, used_before, used, true AS is_used FROM replay
    UNION ALL
    SELECT customer_id, (SELECT max(entry_date) FROM distinct_entries), max(used), NULL, false
    FROM replay GROUP BY 1
), parts AS (
    SELECT u.entry_date - l.entry_date AS age, is_used,
           least(l.opened, u.used) - greatest(l.opened - l.change, u.used_before) AS points
    FROM changes l JOIN uses u USING (customer_id)
    WHERE points > 0
), ages AS (
    SELECT age, sum(points) AS points, sum(points) FILTER (is_used) AS used FROM parts GROUP BY 1
), curve AS (
    SELECT age_days::INT AS age_days, sum(points)::DECIMAL(18, 3) AS points_at_risk,
           coalesce(sum(used) FILTER (age = age_days), 0)::DECIMAL(18, 3) AS points_used
    FROM (SELECT unnest(generate_series(0, max(age))) AS age_days FROM ages)
    JOIN ages ON age >= age_days
    GROUP BY 1
)
SELECT *, product(1 - points_used / points_at_risk) OVER (ORDER BY age_days) AS unused_share
FROM curve
