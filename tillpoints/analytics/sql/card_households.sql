-- uses: unpadded_sales
WITH RECURSIVE shown AS (
    SELECT DISTINCT customer_id, nullif(card_number, '') AS card
    FROM unpadded_sales
    WHERE customer_id <> ''
),
reached(customer_id, relative) AS (
    SELECT customer_id, customer_id FROM shown
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN shown a ON a.customer_id = r.relative JOIN shown b ON b.card = a.card
)
SELECT DISTINCT customer_id, household_id,
       count(DISTINCT customer_id) OVER (PARTITION BY household_id) AS member_count,
       count(DISTINCT card) OVER (PARTITION BY household_id) AS card_count
FROM (SELECT customer_id, min(relative) AS household_id FROM reached GROUP BY ALL)
JOIN shown USING (customer_id)
