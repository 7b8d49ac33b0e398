-- Each line's allocation twice: under the usual rule, and under the strict one that needs evidence.
-- uses: matched_lines, control_totals
SELECT *,
       (statutory_net * 1000)::HUGEINT * (control_total * 100)::HUGEINT AS numerator,
       nullif(basis * 100, 0)::HUGEINT AS denominator,
       coalesce(is_valid * sign(numerator) * sign(denominator)
                * ((2 * abs(numerator) + abs(denominator)) // (2 * abs(denominator))) * 0.001,
                0)::DECIMAL(18, 3) AS allocated_discount
FROM (
    SELECT *,
           round(sum(statutory_net * is_valid) OVER (PARTITION BY needs_evidence, chain_code, day),
                 2)::DECIMAL(18, 2) AS basis
    FROM (
        SELECT *, false AS needs_evidence FROM matched_lines
        UNION ALL
        SELECT * REPLACE (is_valid * has_evidence AS is_valid), true FROM matched_lines
    )
) LEFT JOIN control_totals USING (chain_code, day)
