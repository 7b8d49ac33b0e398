-- uses: pos_snapshot
SELECT * FROM pos_snapshot
