-- The ledger history with identical rows counted once, and each entry's date.
SELECT DISTINCT *, strptime(day::VARCHAR, '%Y%m%d')::DATE AS entry_date FROM ledger_history
