-- uses: points_accrual
SELECT * FROM points_accrual
