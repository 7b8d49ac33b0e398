-- Sales rows of the programme's chains on calendar days.
-- uses: unpadded_sales
SELECT * FROM unpadded_sales SEMI JOIN calendar USING (day) WHERE chain_code IN ('01', '02')
