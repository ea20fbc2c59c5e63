"""Streaming jobs, each backfilled from the stored tables."""
