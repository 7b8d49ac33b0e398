-- uses: picked_scans
SELECT chain_code, day, ticket_id, product_code FROM picked_scans WHERE has_evidence = 1
