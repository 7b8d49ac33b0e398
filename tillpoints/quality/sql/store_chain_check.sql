-- uses: unpadded_stores, unpadded_sales
SELECT *
FROM (
    SELECT DISTINCT store_code, chain_name, if(chain_name = 'ALPHA', '01', '02') AS chain_code,
           if(chain_name = 'ALPHA', 1, 2) AS chain_key,
           if(chain_name IN ('ALPHA', 'BETA'), 0, 1) AS is_catch_all
    FROM unpadded_stores WHERE store_code IS NOT NULL
) s, LATERAL (
    SELECT count(*) AS line_count FROM unpadded_sales l WHERE l.store_code = s.store_code
), LATERAL (
    SELECT count(*) AS other_chain_lines,
           coalesce(sum(gross), 0)::DECIMAL(18, 2) AS other_chain_gross
    FROM unpadded_sales l
    WHERE l.store_code = s.store_code AND l.chain_code IS DISTINCT FROM s.chain_code
), LATERAL (
    SELECT count(*) AS other_chain_keys FROM dim_store d
    WHERE rtrim(d.store_code, ' ') = s.store_code AND d.chain_key IS DISTINCT FROM s.chain_key
)
