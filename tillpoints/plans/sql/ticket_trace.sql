-- uses: programme_sales, points_accrual, points_redemption, discount_allocation
SELECT chain_code, day, ticket_id, count(sold) AS sales_rows, count(scanned) AS scan_rows,
       count(line) AS line_rows, count(valid) AS valid_rows, count(accrued) AS accrual_rows,
       count(redeemed) AS redemption_rows,
       coalesce(sum(points_accrued), 0)::DECIMAL(18, 3) AS points_accrued,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed,
       coalesce(sum(discount_net), 0)::DECIMAL(18, 3) AS discount_net
FROM (
    SELECT chain_code, day, ticket_id, 1 AS sold FROM programme_sales
    UNION ALL BY NAME
    SELECT chain_code, day, ticket_id, 1 AS scanned FROM pos_snapshot
    UNION ALL BY NAME
    SELECT chain_code, day, ticket_id, 1 AS line FROM ticket_lines
    UNION ALL BY NAME
    SELECT chain_code, day, ticket_id, 1 AS valid FROM discount_allocation WHERE is_valid = 1
    UNION ALL BY NAME
    SELECT chain_code, day, ticket_id, 1 AS accrued, points_accrued FROM points_accrual
    UNION ALL BY NAME
    SELECT chain_code, day, ticket_id, 1 AS redeemed, points_redeemed, discount_net
    FROM points_redemption
)
GROUP BY ALL
