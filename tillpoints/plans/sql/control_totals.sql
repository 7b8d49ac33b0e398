-- uses: control_amounts
SELECT chain_code, day, (-sum(loyalty_amount))::DECIMAL(18, 2) AS control_total
FROM control_amounts
GROUP BY ALL
