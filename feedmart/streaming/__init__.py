"""Structured Streaming jobs over feed lines as they arrive."""
