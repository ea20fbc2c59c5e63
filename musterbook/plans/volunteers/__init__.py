"""Volunteer schedules, aggregates and network analysis."""
