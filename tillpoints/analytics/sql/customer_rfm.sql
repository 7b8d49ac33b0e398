-- uses: distinct_entries
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id,
           ((SELECT max(entry_date) FROM distinct_entries) - max(entry_date))::INT AS recency_days,
           count(DISTINCT day) AS visit_days, coalesce(sum(net), 0)::DECIMAL(18, 2) AS net
    FROM distinct_entries
    WHERE entry_type = '1' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
