"""Shift coverage, waitlists and alternative slot assignment strategies."""
