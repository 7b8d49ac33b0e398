-- Ticket lines with everything that the snapshot and the promotions say about their line key.
-- uses: precise_lines, picked_scans, loyalty_promo_keys, campaign_discounts
SELECT l.*,
       if(t.has_evidence = 1, t.points_ticket, 0) AS points_ticket,
       if(t.has_evidence = 1, t.points_spent, 0) AS points_spent,
       if(t.has_evidence = 1, t.promo_units, 0)::DECIMAL(18, 3) AS promo_units,
       (p.day IS NOT NULL)::INT AS is_loyalty_promo,
       (c.day IS NOT NULL)::INT AS is_campaign,
       if(c.day IS NOT NULL, c.campaign_discount, 0)::DECIMAL(18, 2) AS campaign_discount,
       (p.day IS NOT NULL AND t.day IS NOT NULL)::INT AS is_valid,
       coalesce(t.has_evidence, 0) AS has_evidence,
       coalesce(if(l.net = l.gross, l.loyalty_discount,
                   ((l.loyalty_discount * 100)::HUGEINT * 1000 + sign(l.loyalty_discount) * 59)
                       // 118 * 0.001), 0)::DECIMAL(18, 3) AS statutory_net
FROM precise_lines l
LEFT JOIN picked_scans t USING (chain_code, day, ticket_id, product_code)
LEFT JOIN loyalty_promo_keys p USING (chain_code, day, ticket_id, product_code)
LEFT JOIN campaign_discounts c USING (chain_code, day, ticket_id, product_code)
