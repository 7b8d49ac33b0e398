-- uses: unpadded_sales
WITH shown AS (
    SELECT DISTINCT card_number, day, ticket_id, right(ticket_id, 4) AS clock,
           try_cast(clock[1:2] AS INT) * 60 + try_cast(clock[3:4] AS INT) AS minute
    FROM unpadded_sales SEMI JOIN calendar USING (day)
    WHERE card_number <> '' AND regexp_matches(ticket_id, '([01][0-9]|2[0-3])[0-5][0-9]$')
)
SELECT DISTINCT ON (card_number, day) *
FROM (
    SELECT card_number, day,
           count(*) FILTER (a.minute - b.minute BETWEEN 0 AND 59) AS peak_tickets,
           a.clock AS peak_time, count(*) AS day_tickets
    FROM shown a JOIN shown b USING (card_number, day)
    GROUP BY card_number, day, a.ticket_id, a.clock
)
WHERE peak_tickets >= 5
ORDER BY peak_tickets DESC, peak_time
