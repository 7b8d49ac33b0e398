SELECT month, (row_number() OVER (ORDER BY month))::INT AS rn
FROM (SELECT DISTINCT (day // 100)::INT AS month FROM calendar)
ORDER BY month
