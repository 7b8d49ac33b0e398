-- uses: store_keys, product_keys
SELECT day AS day_key, month AS month_key, store_key, product_key, discount_gross, discount_net,
       net_identified, net, points_redeemed, points_accrued, entry_type, chain_code
FROM ledger_history SEMI JOIN calendar USING (day)
LEFT JOIN store_keys s ON s.code = rtrim(store_code, ' ')
LEFT JOIN product_keys p ON p.code = rtrim(product_code, ' ')
