-- uses: programme_chains
SELECT chain_code, day_key::INT AS day, rtrim(store_code, ' ') AS store_code, loyalty_amount
FROM control_sales JOIN dim_store USING (store_key) JOIN programme_chains USING (chain_key)
WHERE day_key IN (SELECT day_key FROM dim_day INTERSECT SELECT day FROM calendar)
