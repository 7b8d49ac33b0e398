"""Models trained on the ledger and feeds. Spark aggregates the data and MLlib fits most models."""
