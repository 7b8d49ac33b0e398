-- Every month from the ledger's first to its last, with or without entries.
-- uses: distinct_entries
SELECT DISTINCT strftime(moment, '%Y%m')::INT AS month
FROM (SELECT unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY)) AS moment
      FROM distinct_entries)
