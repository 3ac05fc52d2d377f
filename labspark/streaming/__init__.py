"""Structured Streaming jobs that keep costs, totals, flags and quarantines current."""
