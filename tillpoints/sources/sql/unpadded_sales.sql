-- The sales feed without trailing spaces, and the promotions that each row falls under.
SELECT *,
       regexp_full_match(promo_code, '\s*\+?0*1') IS TRUE AS loyalty,
       (regexp_full_match(promo_code, '90[0-7]')
        AND regexp_full_match(product_code, '0{15}50[1-8]')) IS TRUE AS campaign
FROM (
    SELECT * REPLACE (
        rtrim(chain_code, ' ') AS chain_code, rtrim(store_code, ' ') AS store_code,
        rtrim(ticket_id, ' ') AS ticket_id, rtrim(customer_id, ' ') AS customer_id,
        rtrim(card_number, ' ') AS card_number, rtrim(product_code, ' ') AS product_code,
        rtrim(promo_code, ' ') AS promo_code)
    FROM sales_lines
)
