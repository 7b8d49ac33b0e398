-- uses: reconciliation_flags
SELECT chain_code, day, ticket_id, product_code, ticket_id || product_code AS line_key,
       greatest(is_loyalty_promo, is_campaign) AS is_promoted
FROM reconciliation_flags
