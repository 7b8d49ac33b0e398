-- uses: unpadded_sales
SELECT product_code, line_count, if(abs(slope) < 1e-6, 0, slope) AS elasticity,
       if(abs(level) < 1e-6, 0, level) AS intercept
FROM (
    SELECT product_code, count(*) AS line_count,
           regr_slope(ln(quantity), ln(gross / quantity)) AS slope,
           regr_intercept(ln(quantity), ln(gross / quantity)) AS level,
           arg_max([gross * 100, quantity * 1000]::HUGEINT[], gross / quantity) AS dearest,
           arg_min([gross * 100, quantity * 1000]::HUGEINT[], gross / quantity) AS cheapest
    FROM unpadded_sales
    WHERE product_code <> '' AND gross > 0 AND quantity > 0
    GROUP BY ALL
)
WHERE line_count >= 30 AND 100 * dearest[1] * cheapest[2] >= 105 * cheapest[1] * dearest[2]
