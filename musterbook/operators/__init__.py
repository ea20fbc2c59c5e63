"""DataFrame transformations for the staffing pipeline, and their shared helpers."""
