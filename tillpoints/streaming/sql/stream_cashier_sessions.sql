-- uses: monitored_scans
SELECT cashier, min(moment) AS first_scan, max(moment) AS last_scan, count(*) AS line_count,
       coalesce(sum(points_spent), 0)::BIGINT AS points_spent
FROM (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY cashier ORDER BY moment) AS breaks
    FROM (
        SELECT *,
               date_diff('minute', lag(moment) OVER (PARTITION BY cashier ORDER BY moment), moment)
                   AS pause
        FROM monitored_scans
        WHERE cashier IS NOT NULL
    )
)
GROUP BY cashier, breaks
