-- uses: programme_sales, redeeming_stores
SELECT chain_code, store_code, count(*) AS line_count,
       (EXISTS (FROM redeeming_stores r
                WHERE r.chain_code = s.chain_code AND r.store_code = s.store_code))::INT
           AS can_redeem
FROM programme_sales s
GROUP BY 1, 2
