-- The till feed without trailing spaces, with each row's remapped store and its own evidence.
SELECT *,
       CASE WHEN legacy_store_code IS NULL THEN '0'
            ELSE regexp_replace(regexp_replace(legacy_store_code, '(?s)^W.*', 'TH2'),
                                '^I01$', 'I02')
       END AS mapped_code,
       (points_spent > 0 OR regexp_full_match(promo_code, '\s*\+?0*1')) IS TRUE AS redeems,
       regexp_matches("time", '^([01][0-9]|2[0-3]):[0-5][0-9]') IS TRUE AS timed
FROM (
    SELECT * REPLACE (
        rtrim(legacy_store_code, ' ') AS legacy_store_code, rtrim("time", ' ') AS "time",
        rtrim(register, ' ') AS register, rtrim(ticket_number, ' ') AS ticket_number,
        rtrim(product_code, ' ') AS product_code, rtrim(promo_code, ' ') AS promo_code,
        rtrim(cashier, ' ') AS cashier, rtrim(raw_ticket_id, ' ') AS raw_ticket_id)
    FROM pos_lines
)
