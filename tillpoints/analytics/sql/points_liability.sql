-- uses: distinct_entries
SELECT chain_code, c.day::INT AS day,
       sum(if(d.day = c.day, accrued, 0))::DECIMAL(18, 3) AS points_accrued,
       sum(if(d.day = c.day, redeemed, 0))::BIGINT AS points_redeemed,
       sum(if(d.day <= c.day, accrued - redeemed, 0))::DECIMAL(18, 3) AS outstanding_points,
       round(outstanding_points::DECIMAL(30, 3) * 0.02625, 2)::DECIMAL(18, 2) AS liability
FROM (
    SELECT chain_code, day, sum(points_accrued) AS accrued,
           coalesce(sum(points_redeemed), 0)::BIGINT AS redeemed,
           min(day) OVER () AS first_day, max(day) OVER () AS last_day
    FROM distinct_entries
    GROUP BY 1, 2
) d JOIN calendar c ON c.day BETWEEN first_day AND last_day
GROUP BY 1, 2
