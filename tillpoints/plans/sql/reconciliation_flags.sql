-- uses: line_key_flags
SELECT * FROM line_key_flags WHERE is_campaign + is_loyalty_promo + pos_no_evidence > 0
