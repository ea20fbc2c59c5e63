"""Reporting and validation jobs for the staffing pipeline."""
