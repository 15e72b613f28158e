"""Structured Streaming jobs: running weekly slot counts of reports and calls."""
