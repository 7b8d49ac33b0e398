-- uses: member_days
SELECT customer_id, day, accrued::DECIMAL(18, 3) AS points_earned,
       (accrued - greatest(debits - earned_before, 0))::DECIMAL(18, 3) AS points_left,
       ((SELECT max(entry_date) FROM distinct_entries) - entry_date)::INT AS age_days
FROM (
    SELECT *, sum(accrued) OVER (PARTITION BY customer_id ORDER BY day) - accrued AS earned_before
    FROM member_days
    WHERE accrued > 0
)
JOIN (SELECT customer_id, sum(redeemed - least(accrued, 0)) AS debits
      FROM member_days GROUP BY ALL) USING (customer_id)
WHERE points_left > 0
