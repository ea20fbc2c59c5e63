"""Tests for the musterbook library."""
