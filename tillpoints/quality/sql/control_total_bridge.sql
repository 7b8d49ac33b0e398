-- uses: discount_allocation
SELECT * EXCLUDE (status),
       (control_total - published - withheld)::DECIMAL(18, 3) AS unallocated, status
FROM (
    SELECT chain_code, day, c.control_total, coalesce(a.basis, 0)::DECIMAL(18, 2) AS basis,
           count(*) FILTER (is_valid = 1) AS valid_lines,
           coalesce(sum(allocated_discount * (1 - is_campaign)), 0)::DECIMAL(18, 3) AS published,
           coalesce(sum(allocated_discount * is_campaign), 0)::DECIMAL(18, 3) AS withheld,
           CASE WHEN c.control_total IS NULL THEN 'no_control'
                WHEN a.basis <> 0 THEN 'allocated'
                ELSE 'zero_basis'
           END AS status
    FROM discount_allocation a FULL JOIN control_totals c USING (chain_code, day)
    GROUP BY ALL
)
