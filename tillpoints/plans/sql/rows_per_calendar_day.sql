-- uses: programme_sales, unpadded_pos
SELECT c.day::INT AS day,
       (SELECT count(*) FROM programme_sales s WHERE s.day = c.day) AS sales_rows,
       (SELECT count(*) FROM unpadded_pos p WHERE p.day = c.day) AS till_rows
FROM calendar c
