"""Reports on the ledger and feeds: member points, sales, basket analysis and fraud indicators."""
