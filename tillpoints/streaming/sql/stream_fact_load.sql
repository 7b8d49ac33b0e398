-- uses: fact_load
SELECT * FROM fact_load
