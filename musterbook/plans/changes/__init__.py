"""Jobs that process the signup site's change feed."""
