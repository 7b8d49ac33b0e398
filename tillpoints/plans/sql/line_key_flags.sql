-- The reconciliation flags of every line key in either feed.
-- uses: ticket_lines, picked_scans, loyalty_promo_keys, campaign_discounts
SELECT chain_code, day, ticket_id, product_code,
       (c.day IS NOT NULL)::INT AS is_campaign,
       (p.day IS NOT NULL)::INT AS is_loyalty_promo,
       (s.day IS NOT NULL)::INT AS in_sales,
       (t.day IS NOT NULL)::INT AS in_pos,
       coalesce(1 - t.has_evidence, 0) AS pos_no_evidence,
       (s.day IS NOT NULL AND c.day IS NULL AND p.day IS NULL)::INT AS other_concept
FROM (SELECT DISTINCT chain_code, day, ticket_id, product_code FROM ticket_lines) s
FULL JOIN picked_scans t USING (chain_code, day, ticket_id, product_code)
FULL JOIN loyalty_promo_keys p USING (chain_code, day, ticket_id, product_code)
FULL JOIN campaign_discounts c USING (chain_code, day, ticket_id, product_code)
WHERE ticket_id IS NOT NULL
