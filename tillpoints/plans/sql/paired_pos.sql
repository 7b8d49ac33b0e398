-- Till rows on calendar days, once for each redeeming store that has their legacy code.
-- uses: unpadded_pos, redeeming_stores
SELECT p.* REPLACE (p.mapped_code AS legacy_store_code), s.chain_code, s.store_code,
       p.day // 100 AS month,
       format('{}-{}-{}-{}-{}{}', s.store_code, p.day, p.register, p.ticket_number,
              p."time"[1:2], p."time"[4:5]) AS ticket_id
FROM unpadded_pos p JOIN redeeming_stores s ON s.legacy_store_code = p.mapped_code
WHERE p.day IN (SELECT day FROM calendar)
