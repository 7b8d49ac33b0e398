"""Structured Streaming jobs that keep tables current between closes."""
