"""Data quality checks on inputs before a close, and discrepancy analysis afterwards."""
