-- The largest surrogate key of each store code.
SELECT rtrim(store_code, ' ') AS code, max(store_key) AS store_key FROM dim_store GROUP BY ALL
