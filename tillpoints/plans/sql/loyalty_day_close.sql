-- uses: ledger_entries
SELECT * FROM ledger_entries
