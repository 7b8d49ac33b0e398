-- uses: points_redemption
SELECT * FROM points_redemption
