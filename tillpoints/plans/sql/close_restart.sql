-- uses: fact_rows
SELECT * FROM fact_rows
