-- uses: unpadded_sales, pos_snapshot
WITH sold AS (SELECT chain_code, day, ticket_id FROM unpadded_sales),
scanned AS (SELECT chain_code, day, ticket_id FROM pos_snapshot),
unmatched AS (
    SELECT *, left(ticket_id, -4) AS stem, try_cast(right(ticket_id, 4) AS INT) AS clock,
           clock // 100 * 60 + clock % 100 AS minute
    FROM (SELECT *, 'sales' AS feed FROM (FROM sold EXCEPT FROM scanned)
          UNION ALL SELECT *, 'till' FROM (FROM scanned EXCEPT FROM sold))
    WHERE regexp_matches(ticket_id, '([01][0-9]|2[0-3])[0-5][0-9]$')
)
SELECT chain_code, day, s.ticket_id, t.ticket_id AS till_ticket_id,
       t.minute - s.minute AS drift_minutes
FROM unmatched s JOIN unmatched t USING (chain_code, day, stem)
WHERE s.feed = 'sales' AND t.feed = 'till' AND abs(t.minute - s.minute) <= 5
QUALIFY row_number() OVER (PARTITION BY chain_code, day, s.ticket_id
                           ORDER BY abs(t.minute - s.minute), t.minute) = 1
