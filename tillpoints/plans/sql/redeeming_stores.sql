-- uses: unpadded_stores, programme_chains
SELECT DISTINCT chain_code, store_code, legacy_store_code
FROM unpadded_stores JOIN programme_chains USING (chain_name)
WHERE NOT regexp_full_match(store_code, 'X00[1-5]')
