-- uses: discount_allocation
SELECT * EXCLUDE (net, loyalty_discount, points_spent, is_campaign, is_valid)
FROM discount_allocation
WHERE is_valid = 1
