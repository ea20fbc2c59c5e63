"""Text and date/time column expressions, implemented with built-in Spark functions only."""
