"""Structured Streaming jobs over newly arriving raw-log files."""
