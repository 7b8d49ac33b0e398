-- uses: promoted_keys, picked_scans, ticket_lines
SELECT chain_code, day, ticket_id, product_code,
       if(has_evidence = 1, points_spent, 0) AS points_spent,
       if(has_evidence = 1, promo_units, 0)::DECIMAL(18, 3) AS promo_units,
       if(has_evidence = 1, points_ticket, 0) AS points_ticket,
       coalesce(is_loyalty_promo, 0) AS is_loyalty_promo, coalesce(is_campaign, 0) AS is_campaign,
       if(is_campaign = 1, campaign_discount, 0)::DECIMAL(18, 2) AS campaign_discount,
       if(is_loyalty_promo = 1 AND has_evidence IS NOT NULL, 1, 0) AS is_valid
FROM promoted_keys p FULL JOIN picked_scans USING (chain_code, day, ticket_id, product_code)
SEMI JOIN ticket_lines USING (chain_code, day, ticket_id, product_code)
WHERE p.day IS NOT NULL OR has_evidence = 1
