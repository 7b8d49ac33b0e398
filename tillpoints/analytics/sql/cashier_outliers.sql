-- uses: unpadded_pos
SELECT *,
       (redemption_tickets / ticket_count - peer_rate)
           / nullif(sqrt(peer_rate * (1 - peer_rate) / ticket_count), 0) AS z_score
FROM (
    SELECT *, sum(redemption_tickets) OVER peers / sum(ticket_count) OVER peers AS peer_rate
    FROM (
        SELECT mapped_code AS legacy_store_code, cashier,
               count(DISTINCT (day, register, ticket_number)) AS ticket_count,
               count(DISTINCT (day, register, ticket_number)) FILTER (redeems) AS redemption_tickets
        FROM unpadded_pos SEMI JOIN calendar USING (day)
        WHERE (cashier || register || ticket_number) IS NOT NULL
        GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY legacy_store_code
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
