"""DataFrame transformations for the daily close, plus general-purpose ones shared across jobs."""
