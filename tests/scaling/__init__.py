"""Test that memory use, shuffle size and write volume scale in proportion to job input."""
