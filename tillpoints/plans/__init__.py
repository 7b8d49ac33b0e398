"""The daily close and the jobs that maintain its stored tables."""
