"""Jobs that read CSV uploads or write outputs."""
