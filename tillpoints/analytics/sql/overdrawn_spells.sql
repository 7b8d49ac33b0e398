-- uses: member_days
SELECT customer_id, min(day) AS start_day, count(*) AS entry_days,
       min(balance)::DECIMAL(18, 3) AS lowest_balance, cleared_day
FROM (
    SELECT *,
           min(if(balance >= 0, day, NULL)) OVER (PARTITION BY customer_id ORDER BY day DESC)
               AS cleared_day
    FROM (SELECT *, sum(accrued - redeemed) OVER (PARTITION BY customer_id ORDER BY day) AS balance
          FROM member_days)
)
WHERE balance < 0
GROUP BY customer_id, cleared_day
