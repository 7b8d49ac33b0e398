-- uses: product_scans, matched_lines
WITH same_day AS (
    SELECT DISTINCT ON (chain_code, day, ticket_id, product_code)
           chain_code, day, ticket_id, product_code, points_spent, promo_units, points_ticket,
           max(has_evidence) OVER (PARTITION BY chain_code, day, ticket_id, product_code) AS shown
    FROM product_scans
    WHERE (strftime(loaded_at, '%Y%m%d')::INT > day) IS NOT TRUE
    ORDER BY points_spent DESC NULLS LAST, promo_units DESC NULLS LAST,
             points_ticket DESC NULLS LAST
)
SELECT day, chain_code, store_code, ticket_id, customer_id, customer_type, card_number,
       ticket_total, product_code,
       if(shown = 1, s.points_spent, 0) AS points_spent_before,
       if(shown = 1, s.promo_units, 0)::DECIMAL(18, 3) AS promo_units_before,
       if(shown = 1, s.points_ticket, 0) AS points_ticket_before,
       (is_loyalty_promo = 1 AND shown IS NOT NULL)::INT AS is_valid_before,
       l.points_spent, l.promo_units, l.points_ticket, is_valid
FROM matched_lines l LEFT JOIN same_day s USING (chain_code, day, ticket_id, product_code)
WHERE (points_spent_before, promo_units_before, points_ticket_before, is_valid_before)
      IS DISTINCT FROM (l.points_spent, l.promo_units, l.points_ticket, is_valid)
