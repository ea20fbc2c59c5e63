"""Structured Streaming jobs that update reports as signups arrive."""
