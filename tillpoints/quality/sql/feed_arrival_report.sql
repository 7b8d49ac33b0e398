SELECT feed, day, count(*) AS line_count, count(*) - count(lag) AS untimed_lines,
       count(*) FILTER (lag > 1) AS late_lines,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 99 + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM (
    SELECT feed, day, (loaded_at::DATE - try_strptime(day::VARCHAR, '%Y%m%d')::DATE)::INT AS lag
    FROM (SELECT 'sales' AS feed, day, loaded_at FROM sales_lines
          UNION ALL SELECT 'pos', day, loaded_at FROM pos_lines)
    SEMI JOIN calendar USING (day)
)
GROUP BY ALL
