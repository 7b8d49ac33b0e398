-- uses: redemptions
SELECT * EXCLUDE (needs_evidence) FROM redemptions WHERE NOT needs_evidence
