-- uses: unpadded_pos, unpadded_stores
SELECT day,
       CASE WHEN (day IN (SELECT day FROM calendar)) IS NOT TRUE THEN 'bad_day'
            WHEN coalesce(product_code, '') = '' THEN 'blank_product'
            WHEN coalesce(register, '') = '' OR coalesce(ticket_number, '') = '' THEN 'no_ticket'
            WHEN NOT timed THEN 'bad_time'
            WHEN (mapped_code IN (SELECT legacy_store_code FROM unpadded_stores)) IS NOT TRUE
                THEN 'unknown_store'
            WHEN copy_number > 1 THEN 'repeat'
            ELSE 'ok'
       END AS status,
       count(*) AS line_count, coalesce(sum(points_spent), 0)::BIGINT AS points_spent
FROM (
    SELECT *, row_number() OVER (PARTITION BY content) AS copy_number
    FROM (SELECT * EXCLUDE (loaded_at) FROM unpadded_pos) content
)
GROUP BY ALL
